"""Exactly-once file ingestion, regardless of late arrivals or job reruns."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from fleetledger.functions.expressions import derive, literal
from fleetledger.sources.files import Folder
from fleetledger.sources.schemas import TABLES, to_ddl, nullify_empty_strings
from fleetledger.sources.store import Store

_FILE_COLUMNS = {"file_path": "string"}
_PATHS_PER_TASK = 10_000


class Delivery(NamedTuple):
    """A batch of files to ingest from one source path, and the label to commit their rows under."""

    path: str
    files: list[str]
    label: str


def iter_pending_deliveries(
    store: Store, table: str, path: str, file_format: str
) -> Iterator[Delivery]:
    """Yield any incomplete delivery from a previous call, then a delivery of any new files at `path`.

    A delivery is complete once its label is committed to `table`, so that table must be written last.
    Files are tracked by full path in the manifest table `<table>_<file_format>_files`.
    """
    manifest = store.table(f"{table}_{file_format}_files")

    def load_delivery(label: str) -> Delivery:
        files = manifest.written_by(label).collect()
        return Delivery(
            files[0].found_at, [to_reader_path(file.file_path) for file in files], label
        )

    for write in manifest.history()[-1:]:
        if not store.table(table).has(write.label):
            yield load_delivery(write.label)

    all_files = store.spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).select("_metadata.file_path")
    # The readers need these paths on the driver anyway. Collecting them now runs the anti join only once.
    new_files = all_files.join(
        manifest.read(empty_as=_FILE_COLUMNS), "file_path", "left_anti"
    ).toArrow()
    if new_files.num_rows:
        label = f"{table} {file_format} delivery {manifest.version() + 1}"
        new_files_df = store.spark.createDataFrame(new_files).coalesce(
            math.ceil(new_files.num_rows / _PATHS_PER_TASK)
        )
        manifest.append(derive(new_files_df, found_at=literal(path)), label)
        yield load_delivery(label)


def to_reader_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def from_reader_path(path: str) -> str:
    """Remove the glob escaping added by `to_reader_path`."""
    return re.sub(r"\\(.)", r"\1", path)


def append_new_files(store: Store, table: str, path: str) -> None:
    """Append the rows of the new Parquet files at `path` to an input table."""
    for delivery in iter_pending_deliveries(store, table, path, "parquet"):
        reader = store.spark.read.schema(to_ddl(TABLES[table]))
        if Folder(store.spark, delivery.path).is_folder():
            reader = reader.option("basePath", delivery.path)
        store.table(table).append(
            nullify_empty_strings(reader.parquet(*delivery.files)), delivery.label
        )
