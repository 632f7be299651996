"""Streaming sources over the raw landing folder.

A `binaryFile` file stream lists new files under the landing root (both
folder layouts, any extension) and the same executor-side splitter as the
batch reader turns each file into envelope rows.  The checkpoint's file log
is the durable record of which files were processed; files are taken in
modification-time order, a bounded number per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators.events import COMMON_LEAVES, explode_events, parse_messages, with_folder_day
from tollgate.schemas import LEAVES
from tollgate.session import prepare
from tollgate.sources.raw import parse_envelope_text, split_concatenated_envelopes

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landing_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    prepare(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # every file below the root, at any depth, as the batch reader takes them
    return reader.option("recursiveFileLookup", "true").load(landing_root)


def envelope_stream(
    spark: SparkSession, landing_root: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed envelope rows of files as they land, with source_file relative to
    base and landed_at, the file's modification time."""
    files = landing_file_stream(spark, landing_root, max_files_per_trigger)
    return parse_envelope_text(split_concatenated_envelopes(files, base if base is not None else landing_root, landed=True))


def request_stream(
    spark: SparkSession,
    landing_root: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Parsed requests as files land, with the folder day and landing time of their file.

    With `names` (see COMMON_LEAVES), only those leaves of the messages are parsed.
    """
    env = with_folder_day(envelope_stream(spark, landing_root, base, max_files_per_trigger))
    return parse_messages(explode_events(env), paths=LEAVES if names is None else [COMMON_LEAVES[n] for n in names])
