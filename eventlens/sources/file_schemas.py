"""Per-file schema validation, run on the executors.

Spark fills columns missing from a file with nulls, and schema merging lets one valid file mask
problems in all the others. Each file's Parquet footer is therefore checked individually.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from eventlens.session import configure_worker_pythonpath
from eventlens.sources.schema import SchemaError, describe_schema_mismatches
from eventlens.sources.workspace import cached

CHECK_RESULT_SCHEMA = "path string, faults string"
MAX_REPORTED_FILES = 5


def _check_parquet_schema(source: pa.NativeFile, expected_schema: StructType) -> str:
    try:
        file_schema = pa.schema(
            field
            for field in pq.read_schema(source)
            if field.name in expected_schema.names
        )
        return describe_schema_mismatches(
            from_arrow_schema(file_schema, prefer_timestamp_ntz=True), expected_schema
        )
    except (pa.ArrowException, OSError, TypeError) as error:
        return f"its schema cannot be read ({error})"


def _check_footer_schema(uri: str, expected_schema: StructType) -> str | None:
    """Describe the file's schema mismatches, or return None if Arrow cannot open it."""
    try:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        with fs.open_input_file(path) as source:
            return _check_parquet_schema(source, expected_schema)
    except (pa.ArrowException, OSError):
        return None


def validate_file_schemas(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaError`, listing files and columns, if any input file fails the schema check.

    Files that Arrow cannot access are loaded through Spark, which has to read them in full.
    """

    def check_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch["uri"].to_pylist()
            errors = pa.array(
                [_check_footer_schema(uri, expected_schema) for uri in uris],
                pa.string(),
            )
            yield pa.record_batch({"path": list(map(unquote, uris)), "faults": errors})

    def check_file_contents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                _check_parquet_schema(pa.BufferReader(c.as_buffer()), expected_schema)
                for c in batch["content"]
            ]
            yield batch.select(["path"]).append_column(
                "faults", pa.array(errors, pa.string())
            )

    configure_worker_pythonpath(spark := df.sparkSession)
    paths = spark.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )
    with cached(paths.mapInArrow(check_footers, CHECK_RESULT_SCHEMA)) as results:
        if fallback_paths := [
            row.path for row in results.where(isnull("faults")).collect()
        ]:
            binary_files = (
                spark.read.format("binaryFile")
                .load(fallback_paths)
                .select("path", "content")
            )
            results = results.unionByName(
                binary_files.mapInArrow(check_file_contents, CHECK_RESULT_SCHEMA)
            )
        invalid_files = results.where(col("faults") != "")
        if reported_files := invalid_files.orderBy("path").take(MAX_REPORTED_FILES):
            details = "\n".join(f"{row.faults} in {row.path}" for row in reported_files)
            raise SchemaError(
                f"{details}\nFaulty files in all: {invalid_files.count()}"
            )
