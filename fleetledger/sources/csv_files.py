"""Read and write the CSV dialect used for invoice header and line deliveries."""

from codecs import BOM_UTF8
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.deliveries import from_reader_path
from fleetledger.sources.files import Folder
from fleetledger.sources.schemas import Columns, to_ddl

# UTF-8 with a header row and RFC 4180 quoting. Empty fields are null and whitespace is preserved. The line
# separator is set explicitly because Spark would otherwise normalize line breaks inside quoted values.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Opening a file is I/O-bound, so header rows are read concurrently.
_HEADER_READERS = 16
_BLOCK_BYTES = 4096
# A longer first line cannot be a valid header, so the file is rejected regardless of its line ending.
_MAX_HEADER_BYTES = 1 << 20


def read_csv(spark: SparkSession, files: list[str], columns: Columns) -> DataFrame:
    """Read CSV files, detecting each file's line ending (LF or CRLF) from its header row.

    Adds `file_path` and the corrupt record column `unreadable`, which holds the raw text of malformed rows.
    A header that does not match `columns` is an error. Multiline CSV is not splittable, so each file is read
    by a single task: large deliveries should be split into many files.
    """

    def read_files(paths: list[str], line_sep: str) -> DataFrame:
        reader = spark.read.schema(to_ddl({**columns, "unreadable": "string"})).options(
            **DIALECT
        )
        df = reader.csv(
            paths,
            lineSep=line_sep,
            columnNameOfCorruptRecord="unreadable",
            enforceSchema=False,
        )
        return df.selectExpr("*", "_metadata.file_path")

    files = sorted(set(files))
    files_by_line_sep = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for file, line_sep in zip(
            files, pool.map(partial(_detect_line_ending, spark), files)
        ):
            files_by_line_sep[line_sep].append(file)
    return reduce(
        DataFrame.union,
        (read_files(paths, line_sep) for line_sep, paths in files_by_line_sep.items()),
    )


def _detect_line_ending(spark: SparkSession, file: str) -> str:
    """Return the line ending of the first non-blank line. Avoids Spark's readers, which would scan the whole file."""
    folder, name = from_reader_path(file).rsplit("/", 1)
    buffer = b""
    with closing(Folder(spark, folder).read_blocks(name, _BLOCK_BYTES)) as blocks:
        for block in blocks:
            buffer = (buffer + block).removeprefix(BOM_UTF8).lstrip()
            if b"\n" in buffer or len(buffer) > _MAX_HEADER_BYTES:
                break
    return "\r\n" if buffer.partition(b"\n")[0].endswith(b"\r") else "\n"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV to a new directory in a format that round-trips through `read_csv`."""
    df.write.options(**DIALECT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        output_dir, quoteAll=True
    )
