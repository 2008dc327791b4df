"""SQL building blocks that unpack float16 series without any UDF.

Used by the SQL statements that restate the series jobs: a cell's hex text is
cut into 2-byte little-endian words and each word is decoded by the IEEE
half-precision rule (sign, 5-bit exponent, 10-bit mantissa).  The statements
use only portable functions (hex, substr, range, casts).
"""

# Valid rows exploded to one row per day with the decoded value (NULL for NaN days).
DAILY_VALUES_CTE = """
valid_rows AS (
  SELECT *, hex("Values") AS _h, row_number() OVER () AS _rid
  FROM weather_series WHERE octet_length("Values") = 730
),
day_numbers AS (SELECT range AS day FROM range(365)),
raw_words AS (
  SELECT v.*, d.day,
         ('0x' || substr(v._h, 4 * d.day + 3, 2) || substr(v._h, 4 * d.day + 1, 2))::INTEGER AS _u
  FROM valid_rows v CROSS JOIN day_numbers d
),
daily AS (
  SELECT *,
    CASE WHEN ((_u >> 10) & 31) = 31 AND (_u & 1023) <> 0 THEN NULL
         ELSE (CASE WHEN _u >= 32768 THEN -1.0 ELSE 1.0 END) *
              (CASE WHEN ((_u >> 10) & 31) = 0 THEN (_u & 1023) * pow(2.0, -24)
                    WHEN ((_u >> 10) & 31) = 31 THEN 'inf'::DOUBLE
                    ELSE (1024 + (_u & 1023)) * pow(2.0, ((_u >> 10) & 31) - 25) END)
    END AS value
  FROM raw_words
)"""

# Per valid row: number of NaN days.
MISSING_PER_ROW_CTE = DAILY_VALUES_CTE + """,
missing_per_row AS (
  SELECT _rid, any_value("Station") AS "Station", any_value("Measurement") AS "Measurement",
         any_value("Year") AS "Year", any_value(loaded_at) AS loaded_at, any_value(state) AS state,
         count(*) FILTER (WHERE value IS NULL) AS n_missing
  FROM daily
  GROUP BY _rid
)"""
