"""Table readers with declared schemas, SQL over files and partitioned copies."""
