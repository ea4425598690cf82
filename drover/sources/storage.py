"""Where jobs store their tables, and how they write and read them back.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``; every executor can reach it and it survives the loss
of any one machine. Only a local session without that setting gets a fresh
private folder, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a published table that one task sorts.
SORTED_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir`` or the context's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="drover-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def table_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder of a stored table of the archive at ``root``; tables of different archives never share one."""
    return "/".join([shared_dir(spark), "tables", f"archive={fingerprint({'root': root.rstrip('/')})}", *parts])


def selection_label(month: str | None = None, start: str | None = None, end: str | None = None) -> str:
    """Label of a release selection: ``YYYY_MM``, ``A_to_B`` or ``all``."""
    if month:
        return month.replace("-", "_")
    if start and end:
        return f"{start.replace('-', '_')}_to_{end.replace('-', '_')}"
    return "all"


def selected_releases(month: str | None = None, start: str | None = None, end: str | None = None) -> tuple[str, str] | None:
    """First and last release month of a selection; None selects all."""
    if month:
        return month, month
    return (start, end) if start and end else None


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Overwrite the table at ``path``; only that folder is replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def write_and_read(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table with the original column order.

    Reading the stored table back cuts the lineage, so later steps start from
    files rather than recomputing the plan.
    """
    columns = df.columns
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path).select(*columns)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in a folder of its own and read back, for a run that reads it several times.

    The folders lie under ``runs`` in the shared folder and may be removed once their run is over.
    """
    return write_and_read(df, f"{shared_dir(df.sparkSession)}/runs/{uuid.uuid4().hex}/{name}")


def sort_partitions(df: DataFrame) -> int:
    """How many partitions ``df`` is dealt out to before they are sorted: one for ``SORTED_ROWS`` rows, but one a core at least.

    The rows of the Parquet files that ``df`` reads are counted, which takes no more than their footers.
    """
    spark = df.sparkSession
    files = [unquote(f) for f in df.inputFiles() if f.endswith(".parquet")]
    read = spark.read.parquet(*files).count() if files else 0
    return max(spark.sparkContext.defaultParallelism, -(-read // SORTED_ROWS))


def exists(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker at ``path``."""
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS")
        return True
    except AnalysisException:
        return False


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Parquet tables whose folders match ``pattern`` and that were written to the end."""
    try:
        files = spark.read.parquet(pattern).inputFiles()
    except AnalysisException:
        return []
    return [folder for folder in sorted({f.rsplit("/", 1)[0] for f in files}) if exists(spark, folder)]


def fingerprint(params: dict) -> str:
    """Short stable hash of the parameters a stored table was built with."""
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def input_version(*inputs: DataFrame) -> list[str]:
    """Row count and time of the last change of the files behind each table, as part of a stored table's parameters."""
    seen = [df.agg(F.count("*"), F.max("_metadata.file_modification_time").cast("string")).first() for df in inputs]
    return [f"{rows} rows, {changed}" for rows, changed in seen]


def load_or_build(spark: SparkSession, path: str, builder: Callable[[], DataFrame], params: dict) -> DataFrame:
    """Reuse the table stored for exactly these parameters, else build, store and read it.

    The parameter fingerprint is part of the folder name, so a table built
    with another window or scenario band is never reused by mistake. With the
    :func:`input_version` of what it reads among the parameters, neither is one
    from before a new release.
    """
    target = f"{path.rstrip('/')}/params={fingerprint(params)}"
    if exists(spark, target):
        return spark.read.parquet(target)
    return write_and_read(builder(), target)


def read_processed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Read a stored processed table with its declared schema.

    CSV is read as text and cast by name with the ``try_`` forms, so a bad
    value becomes null instead of failing the job. A missing table is an
    error; so are missing required columns, listed in sorted order. Extra
    columns are allowed and kept.
    """
    try:
        if fmt == "csv":
            raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        else:
            raw = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"no stored table at {path}") from err
    required = list(schema.fieldNames() if required is None else required)
    missing = sorted(set(required) - set(raw.columns))
    if missing:
        raise ValueError(f"table at {path} lacks required columns: {', '.join(missing)}")
    typed = []
    for c in raw.columns:
        field = next((f for f in schema.fields if f.name == c), None)
        if field is None or fmt != "csv":
            typed.append(F.col(c))
        elif isinstance(field.dataType, T.DateType):
            typed.append(F.try_to_date(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            typed.append(F.col(c).try_cast(field.dataType).alias(c))
    return raw.select(*typed)


def safe_name(text: str) -> str:
    """File-system friendly form of a label."""
    return re.sub(r"[^A-Za-z0-9_.=-]", "_", text)
