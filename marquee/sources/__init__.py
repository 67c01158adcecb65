"""Reading deliveries, writing and versioning stored tables, and the session
catalog."""

from marquee.sources.catalog import (
    define_view,
    describe_schema,
    drop_view_if_exists,
    preview,
    register_view,
    relation_exists,
)
from marquee.sources.landed import (
    MOVIES_COLUMNS,
    RATINGS_COLUMNS,
    read_movies,
    read_parquet,
    read_ratings,
    read_text_table,
    write_parquet,
)
from marquee.sources.snapshots import SnapshotTable
from marquee.sources.storage import new_run_dir, work_root

__all__ = [
    "MOVIES_COLUMNS",
    "RATINGS_COLUMNS",
    "SnapshotTable",
    "define_view",
    "describe_schema",
    "drop_view_if_exists",
    "new_run_dir",
    "preview",
    "read_movies",
    "read_parquet",
    "read_ratings",
    "read_text_table",
    "register_view",
    "relation_exists",
    "work_root",
    "write_parquet",
]
