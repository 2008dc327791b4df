"""Element-wise aggregation of fixed-length vectors by key.

Spark has no built-in element-wise sum over array columns.  Exploding every
vector into one row per element multiplies the rows that flow through the
JVM by the vector length (365 or 784), and a self-join for pair products by
its square.  Instead each task folds its Arrow batches into per-key NumPy
accumulators (``mapInArrow``) and emits one partial per key (or per key and
matrix row); a keyed shuffle then merges the partials with NumPy.
The shuffle carries partials whose size depends on keys and vector length,
never on the number of input rows, and a hot key costs the same as any other.

Missing elements (null or NaN) are excluded from sums, counts and products.
Centred products need no means beforehand: each task also adds up every element
over the rows in which the other one is defined, and the means enter after the
merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.pandas.types import to_arrow_schema

from vectorframe.functions.series import decode_float16_matrix

# Upper bound on keys a task accumulates before it emits its partials early.
MAX_OPEN_KEYS = 64
# Vector elements handled at a time: a batch of 10,000 images takes 63 MB, and each intermediate result as much again.
PIECE_VALUES = 1 << 18


def list_matrix(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """(row mask of vectors with exactly ``dim`` elements, float64 matrix with NaN for missing elements).

    Accepts array<double> columns and packed float16 binaries (decoded in the same pass).
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return decode_float16_matrix(column, dim)
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    ok = lengths == dim
    if not ok.any():
        return ok, np.zeros((0, dim), dtype=np.float64)
    kept = column.filter(pa.array(ok)) if not ok.all() else column
    flat = pc.list_flatten(kept).cast(pa.float64()).to_numpy(zero_copy_only=False)
    return ok, flat.reshape(-1, dim)


def pieces(batches: Iterable[pa.RecordBatch | pa.Array], dim: int) -> Iterator[pa.RecordBatch | pa.Array]:
    """The same rows in slices of at most about ``PIECE_VALUES`` vector elements, so that what is computed from one stays small."""
    rows = max(1, PIECE_VALUES // max(1, dim))
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _key_ids(batch: pa.RecordBatch, keys: Sequence[str], rows: np.ndarray):
    """Group ids for the selected ``rows`` of the batch and the distinct key tuples in id order (nulls are keys too)."""
    n = int(rows.sum())
    if not keys:
        return np.zeros(n, dtype=np.int64), [()]
    selector = pa.array(rows)
    codes, dictionaries = [], []
    combined = np.zeros(n, dtype=np.int64)
    for k in keys:
        encoded = batch.column(k).filter(selector).dictionary_encode(null_encoding="encode")
        idx = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        codes.append(idx)
        dictionaries.append(encoded.dictionary)
        combined = combined * max(len(encoded.dictionary), 1) + idx
    ids, uniques = pd.factorize(combined)
    first = np.empty(len(uniques), dtype=np.int64)
    first[ids[::-1]] = np.arange(n - 1, -1, -1)
    tuples = [tuple(dictionaries[c][int(codes[c][r])].as_py() for c in range(len(keys))) for r in first]
    return ids.astype(np.int64), tuples


def _segments(ids: np.ndarray):
    order = np.argsort(ids, kind="stable")
    sorted_ids = ids[order]
    starts = np.flatnonzero(np.r_[True, sorted_ids[1:] != sorted_ids[:-1]]) if len(ids) else np.zeros(0, int)
    return order, sorted_ids, starts


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(k, df.schema[k].dataType) for k in keys]


def _key_arrays(schema: T.StructType, keys: Sequence[str], tuples: list[tuple], repeat: int) -> list[pa.Array]:
    """Key columns for ``tuples``, each tuple repeated ``repeat`` times (vectorised with ``take``)."""
    from pyspark.sql.pandas.types import to_arrow_type

    index = pa.array(np.repeat(np.arange(len(tuples), dtype=np.int64), repeat))
    out = []
    for k_index, k in enumerate(keys):
        base = pa.array([t[k_index] for t in tuples], type=to_arrow_type(schema[k].dataType))
        out.append(base.take(index))
    return out


# Partials of a key are first merged in this many groups of tasks.
MERGE_FAN_IN = 64
# Rows of a group that one task multiplies when groups are many, and groups whose sizes may be broadcast.
ROWS_PER_TASK = 100_000
MOST_BROADCAST_GROUPS = 100_000


def merge_vectors(partial: DataFrame, keys: Sequence[str], column: str = "_vec", name: str = "_sum") -> DataFrame:
    """Element-wise sum of equal-length array<double> partials per key.

    Every task already emits one partial per key, so a map-side combine would
    not shrink the shuffle.  The partials are hash-partitioned by key and each
    reducer streams its batches through NumPy accumulators: a key's partials
    are never gathered into one array, and memory per reducer is its keys
    times the vector length.  A first round merges them per key and task group
    (task id modulo ``MERGE_FAN_IN``), so no reducer receives more than
    ``MERGE_FAN_IN`` partials per key from the final round however many tasks
    there are.
    """
    keys = list(keys)
    spread = partial.withColumn("_spread", F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)))
    return _merge_round(_merge_round(spread, keys + ["_spread"], column, column).drop("_spread"), keys, column, name)


def _merge_round(partial: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    keys = list(keys)
    shuffled = partial.repartition(*keys) if keys else partial.repartition(1)
    in_schema = shuffled.schema
    out_schema = T.StructType(_key_fields(shuffled, keys) + [T.StructField(name, T.ArrayType(T.DoubleType()))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            width = int(pc.list_value_length(batch.column(column))[0].as_py())
            for piece in pieces([batch], width):
                ok, x = list_matrix(piece.column(column), width)
                ids, tuples = _key_ids(piece, keys, ok)
                order, sorted_ids, starts = _segments(ids)
                sums = np.add.reduceat(x[order], starts, axis=0)
                for s_index, start in enumerate(starts):
                    t = tuples[sorted_ids[start]]
                    acc = state.get(t)
                    if acc is None:
                        state[t] = sums[s_index].copy()
                    else:
                        acc += sums[s_index]
        if state:
            tuples = list(state)
            width = len(state[tuples[0]])
            arrays = _key_arrays(in_schema, keys, tuples, 1)
            offsets = np.arange(0, (len(tuples) + 1) * width, width, dtype=np.int64)
            flat = np.concatenate([state[t] for t in tuples])
            arrays.append(pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat)).cast(pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(arrays, schema=out_arrow)

    out_arrow = to_arrow_schema(out_schema)
    return shuffled.mapInArrow(merge, out_schema)


def vector_partial_sums(
    df: DataFrame,
    keys: Sequence[str],
    vector: str,
    dim: int,
    squares: bool = False,
    max_open_keys: int = MAX_OPEN_KEYS,
    center_values: Sequence[float] | None = None,
) -> DataFrame:
    """Per task and key: one array ``_vec`` = sums (dim), defined counts (dim) and, optionally, squares (dim).

    Rows whose vector does not have exactly ``dim`` elements are skipped.
    ``center_values`` subtracts one constant vector from every row first.
    """
    shift = None if center_values is None else np.asarray(center_values, dtype=np.float64)
    keys = list(keys)
    source = df.select(*keys, vector)
    out_schema = T.StructType(_key_fields(source, keys) + [T.StructField("_vec", T.ArrayType(T.DoubleType()))])
    in_schema = source.schema
    width = dim * (3 if squares else 2)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple, np.ndarray] = {}

        def flush():
            if not state:
                return None
            tuples = list(state)
            flat = np.concatenate([state[t] for t in tuples])
            offsets = np.arange(0, (len(tuples) + 1) * width, width, dtype=np.int32)
            arrays = _key_arrays(in_schema, keys, tuples, 1)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
            state.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=out_arrow)

        for batch in pieces(batches, dim):
            ok, x = list_matrix(batch.column(vector), dim)
            if not len(x):
                continue
            if shift is not None:
                x = x - shift
            defined = ~np.isnan(x)
            x = np.where(defined, x, 0.0)
            parts = [x, defined.astype(np.float64)] + ([x * x] if squares else [])
            stacked = np.concatenate(parts, axis=1)
            ids, tuples = _key_ids(batch, keys, ok)
            order, sorted_ids, starts = _segments(ids)
            sums = np.add.reduceat(stacked[order], starts, axis=0)
            for s_index, start in enumerate(starts):
                t = tuples[sorted_ids[start]]
                acc = state.get(t)
                if acc is None:
                    state[t] = sums[s_index].copy()
                else:
                    acc += sums[s_index]
            if len(state) > max_open_keys:
                out = flush()
                if out is not None:
                    yield out
        out = flush()
        if out is not None:
            yield out

    out_arrow = to_arrow_schema(out_schema)
    return source.mapInArrow(fold, out_schema)


def vector_sums_wide(
    df: DataFrame,
    keys: Sequence[str],
    vector: str,
    dim: int,
    squares: bool = False,
    center_values: Sequence[float] | None = None,
) -> DataFrame:
    """One row per key: ``total`` and ``defined`` arrays (and ``squares``) of length ``dim``."""
    partial = vector_partial_sums(df, keys, vector, dim, squares=squares, center_values=center_values)
    merged = merge_vectors(partial, keys)
    cols = [
        F.slice("_sum", 1, dim).alias("total"),
        F.transform(F.slice("_sum", dim + 1, dim), lambda c: F.round(c).cast("long")).alias("defined"),
    ]
    if squares:
        cols.append(F.slice("_sum", 2 * dim + 1, dim).alias("squares"))
    return merged.select(*keys, *cols)


def vector_sums(
    df: DataFrame,
    keys: Sequence[str],
    vector: str,
    dim: int,
    squares: bool = False,
) -> DataFrame:
    """Per key and position 0..dim-1: ``total`` of defined elements and their count ``defined``.

    Every key present with at least one vector of length ``dim`` gets all
    ``dim`` positions (total 0 and defined 0 where nothing is defined).
    """
    merged = merge_vectors(vector_partial_sums(df, keys, vector, dim, squares=squares), keys)
    pos = F.col("pos")
    cols = [F.get("_sum", pos).alias("total"), F.round(F.get("_sum", pos + dim)).cast("long").alias("defined")]
    if squares:
        cols.append(F.get("_sum", pos + 2 * dim).alias("squares"))
    exploded = merged.select(*keys, "_sum", F.explode(F.sequence(F.lit(0), F.lit(dim - 1))).alias("pos"))
    return exploded.select(*keys, pos.cast("int").alias("pos"), *cols)


def split_groups(df: DataFrame, keys: Sequence[str], vector: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` shuffled so that a task meets few groups and no more than about ``rows_per_task`` rows of each.

    A group's rows are counted first and dealt, by their vector's hash, to as
    many tasks as they need.  Rows with a null key are dropped.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).alias("_parts"))
    if sizes.count() <= MOST_BROADCAST_GROUPS:
        sizes = F.broadcast(sizes)
    dealt = df.join(sizes, keys).withColumn("_part", F.pmod(F.xxhash64(F.col(vector)), F.col("_parts")))
    return dealt.repartition(*keys, "_part").drop("_parts", "_part")


def _add_products(sums: list[np.ndarray], x: np.ndarray, defined: np.ndarray) -> None:
    """Add X'X, M'M and, if wanted, X'M of some rows; M marks defined elements and undefined ones are 0 in X."""
    infinite = np.isinf(x).any(axis=1)
    if infinite.any():
        # Infinity times the 0 of a missing element is no number: these rare rows add their defined pairs only.
        for row, known in zip(x[infinite], defined[infinite]):
            at = np.ix_(known, known)
            sums[0][at] += np.outer(row[known], row[known])
            sums[1][at] += 1
            if len(sums) > 2:
                sums[2][at] += row[known][:, None]
        x, defined = x[~infinite], defined[~infinite]
    mask = defined.astype(np.float64)
    sums[0] += x.T @ x
    sums[1] += mask.T @ mask
    if len(sums) > 2:
        sums[2] += x.T @ mask


def vector_cross_products(df: DataFrame, keys: Sequence[str], vector: str, dim: int, centred: bool = False, max_open_keys: int = 8) -> DataFrame:
    """Per key and day i: arrays ``products`` (sum of x_i * x_j over rows where both are defined) and ``pairs``.

    With ``centred``, each x_i is reduced by its mean over the key's rows in
    which it is defined, and the plain products (``raw``) and each day's sum
    (``total``) come along.  Each task multiplies whole batches with BLAS and
    emits, per key, the triangles of the symmetric sums (and one full matrix if
    centred) packed in rows of 2 d values; the partials are merged per
    (key, chunk) after the shuffle and each group's merged chunks are unpacked
    into full matrix rows on one executor.  The shuffle is about d rows per key
    and task, however many records there are.  With many groups, pass ``df``
    through ``split_groups`` first.
    """
    keys = list(keys)
    if not keys:
        with_key = df.withColumn("_one_group", F.lit(0))
        return vector_cross_products(with_key, ["_one_group"], vector, dim, centred, max_open_keys).drop("_one_group")
    return cross_product_rows(cross_product_sums(df, keys, vector, dim, centred, max_open_keys), keys, dim, centred)


def cross_product_sums(df: DataFrame, keys: Sequence[str], vector: str, dim: int, centred: bool = False, max_open_keys: int = 8) -> DataFrame:
    """What `vector_cross_products` adds up, in packed form: (keys, chunk, ``_sum``), chunks of 2 d values.

    Packed sums of several tables add up element by element (`merge_vectors` by
    keys and chunk).  Of symmetric matrices they hold the upper triangles only.
    """
    keys = list(keys)
    # A local sort (no shuffle) makes each task meet its groups one after another,
    # so it holds one group's d x d accumulators at a time and emits one partial per group.
    source = df.select(*keys, vector).sortWithinPartitions(*keys)
    in_schema = source.schema
    out_schema = T.StructType(
        _key_fields(source, keys) + [T.StructField("chunk", T.IntegerType()), T.StructField("_vec", T.ArrayType(T.DoubleType()))]
    )
    upper = np.triu_indices(dim)
    tri, width, matrices = len(upper[0]), 2 * dim, 3 if centred else 2
    chunks = -(-(2 * tri + (dim * dim if centred else 0)) // width)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple, list[np.ndarray]] = {}

        def flush_groups(groups: dict[tuple, list[np.ndarray]]):
            if not groups:
                return None
            tuples = list(groups)
            arrays = _key_arrays(in_schema, keys, tuples, chunks)
            arrays.append(pa.array(np.tile(np.arange(chunks, dtype=np.int32), len(tuples))))
            packed = np.zeros((len(tuples), chunks * width))
            for n_t, t in enumerate(tuples):
                packed[n_t, :tri] = groups[t][0][upper]
                packed[n_t, tri : 2 * tri] = groups[t][1][upper]
                if centred:
                    packed[n_t, 2 * tri : 2 * tri + dim * dim] = groups[t][2].ravel()
            offsets = np.arange(0, len(tuples) * chunks * width + 1, width, dtype=np.int64)
            arrays.append(pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(packed.ravel())).cast(pa.list_(pa.float64())))
            return pa.RecordBatch.from_arrays(arrays, schema=out_arrow)

        def flush():
            out = flush_groups(state)
            state.clear()
            return out

        for batch in pieces(batches, dim):
            ok, x = list_matrix(batch.column(vector), dim)
            if not len(x):
                continue
            defined = ~np.isnan(x)
            x = np.where(defined, x, 0.0)
            ids, tuples = _key_ids(batch, keys, ok)
            order, sorted_ids, starts = _segments(ids)
            bounds = list(starts) + [len(order)]
            for s_index in range(len(starts)):
                rows = order[bounds[s_index] : bounds[s_index + 1]]
                t = tuples[sorted_ids[bounds[s_index]]]
                acc = state.get(t)
                if acc is None:
                    acc = state[t] = [np.zeros((dim, dim)) for _ in range(matrices)]
                _add_products(acc, x[rows], defined[rows])
            if keys and len(state) > 1:
                # Input is sorted by key: every group but the batch's last one is complete.
                last = tuples[ids[-1]]
                done = {t: state.pop(t) for t in list(state) if t != last}
                out = flush_groups(done)
                if out is not None:
                    yield out
            if len(state) > max_open_keys:
                out = flush()
                if out is not None:
                    yield out
        out = flush()
        if out is not None:
            yield out

    out_arrow = to_arrow_schema(out_schema)
    return merge_vectors(source.mapInArrow(fold, out_schema), keys + ["chunk"])


def cross_product_rows(merged: DataFrame, keys: Sequence[str], dim: int, centred: bool = False) -> DataFrame:
    """The matrices of `vector_cross_products` from packed sums; each group's are unpacked on one executor."""
    keys, upper = list(keys), np.triu_indices(dim)
    tri, width = len(upper[0]), 2 * dim
    rows_schema = T.StructType(
        _key_fields(merged, keys)
        + [T.StructField("i", T.IntegerType()), T.StructField("products", T.ArrayType(T.DoubleType())), T.StructField("_pairs", T.ArrayType(T.DoubleType()))]
        + ([T.StructField("raw", T.ArrayType(T.DoubleType())), T.StructField("total", T.DoubleType())] if centred else [])
    )

    def unpack(key: tuple, table: pa.Table) -> pa.Table:
        # One group's chunks (about 2 d rows of 2 d values at most): rebuild the full matrices.
        order = np.argsort(table.column("chunk").to_numpy())
        flat = pc.list_flatten(table.column("_sum").combine_chunks()).to_numpy(zero_copy_only=False).reshape(len(order), width)[order].ravel()
        full = []
        for part in (flat[:tri], flat[tri : 2 * tri]):
            m = np.zeros((dim, dim))
            m[upper] = part
            m = m + m.T - np.diag(np.diag(m))
            full.append(m)
        if centred:
            products, pairs = full
            more = [products.copy(), np.diag(flat[2 * tri : 2 * tri + dim * dim].reshape(dim, dim))]
            totals = flat[2 * tri : 2 * tri + dim * dim].reshape(dim, dim)
            # totals[i, j] adds up x_i over the rows in which j is defined.
            mean = np.divide(np.diag(totals), np.diag(pairs), out=np.zeros(dim), where=np.diag(pairs) > 0)
            with np.errstate(invalid="ignore"):
                full[0] = products - totals * mean - (totals * mean).T + pairs * np.outer(mean, mean)
        columns = {k: pa.array([key[k_index].as_py()] * dim, type=table.schema.field(k).type) for k_index, k in enumerate(keys)}
        columns["i"] = pa.array(np.arange(dim, dtype=np.int32))
        offsets = pa.array(np.arange(0, dim * dim + 1, dim, dtype=np.int32))
        columns["products"] = pa.ListArray.from_arrays(offsets, pa.array(full[0].ravel()))
        columns["_pairs"] = pa.ListArray.from_arrays(offsets, pa.array(full[1].ravel()))
        if centred:
            columns["raw"] = pa.ListArray.from_arrays(offsets, pa.array(more[0].ravel()))
            columns["total"] = pa.array(more[1])
        return pa.table(columns)

    rows = merged.groupBy(*keys).applyInArrow(unpack, rows_schema)
    pairs = F.transform("_pairs", lambda c: F.round(c).cast("long")).alias("pairs")
    return rows.select(*keys, "i", "products", pairs, *(["raw", "total"] if centred else []))


def rows_to_pairs(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Explode matrix rows (keys, i, arrays) into one row per (keys, i, j) with one value per array column."""
    zipped = F.arrays_zip(*[F.col(c) for c in columns])
    exploded = rows.select(*keys, "i", F.posexplode(zipped).alias("j", "_z"))
    return exploded.select(*keys, "i", F.col("j").cast("int").alias("j"), *[F.col(f"_z.{c}").alias(c) for c in columns])


def element_value_counts(df: DataFrame, keys: Sequence[str], vector: str, dim: int, max_open_values: int = 1 << 20) -> DataFrame:
    """(keys, value, cnt): how often each defined element value occurs per key.

    Each task counts with ``np.unique`` and emits one partial per key and
    value; the partials are merged by a ``groupBy().sum()``.  For float16
    series a key has at most 65,536 distinct values, so the shuffle is bounded
    by keys, not rows.
    """
    keys = list(keys)
    source = df.select(*keys, vector)
    in_schema = source.schema
    out_schema = T.StructType(_key_fields(source, keys) + [T.StructField("value", T.DoubleType()), T.StructField("cnt", T.LongType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple, list[tuple[np.ndarray, np.ndarray]]] = {}
        held = [0]

        def flush():
            if not state:
                return None
            tuples, vals, cnts = [], [], []
            for t, parts in state.items():
                v = np.concatenate([p[0] for p in parts])
                c = np.concatenate([p[1] for p in parts])
                u, inv = np.unique(v, return_inverse=True)
                total = np.bincount(inv, weights=c).astype(np.int64)
                tuples.extend([t] * len(u))
                vals.append(u)
                cnts.append(total)
            arrays = [pa.array([t[k_index] for t in tuples], type=out_arrow.field(k).type) for k_index, k in enumerate(keys)]
            arrays += [pa.array(np.concatenate(vals)), pa.array(np.concatenate(cnts))]
            state.clear()
            held[0] = 0
            return pa.RecordBatch.from_arrays(arrays, schema=out_arrow)

        for batch in pieces(batches, dim):
            ok, x = list_matrix(batch.column(vector), dim)
            if not len(x):
                continue
            ids, tuples = _key_ids(batch, keys, ok)
            order, sorted_ids, starts = _segments(ids)
            bounds = list(starts) + [len(order)]
            for s_index in range(len(starts)):
                rows = order[bounds[s_index] : bounds[s_index + 1]]
                values = x[rows].ravel()
                values = values[~np.isnan(values)]
                u, c = np.unique(values, return_counts=True)
                state.setdefault(tuples[sorted_ids[bounds[s_index]]], []).append((u, c.astype(np.int64)))
                held[0] += len(u)
            if held[0] > max_open_values:
                out = flush()
                if out is not None:
                    yield out
        out = flush()
        if out is not None:
            yield out

    out_arrow = to_arrow_schema(out_schema)
    partial = source.mapInArrow(fold, out_schema)
    return partial.groupBy(*keys, "value").agg(F.sum("cnt").alias("cnt"))
