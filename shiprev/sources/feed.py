"""Raw delimited feed files, parsed into typed customer, orders and lineitem rows.

The feed arrives as one row per text line (``file_name, line_no, line,
received_at``). ``file_name``'s folder names the relation (``customer/``,
``orders/``, ``lineitem/``) and its extension the format (``.tbl``, also of a
folder of part files, is pipe-separated, anything else comma-separated). Each line is classified as

* ``skipped``: blank, or equal to the relation's column names joined by commas;
* ``rejected``: wrong field count, or a field that fails its type;
* ``loaded``: everything else, typed with the relation's fixed layout.

Parsing is a narrow projection of built-in expressions (no Python, no
shuffle), so it scales with the number of lines and never shifts a field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprev import schemas
from shiprev.functions.parsing import FIELD_COUNT, csv_fields, plain_field, tbl_fields, typed
from shiprev.storage import stored

RELATIONS = ("customer", "orders", "lineitem")

TBL = r"\.tbl(/|$)"  # names of pipe-separated files

SKIPPED = "skipped"
REJECTED = "rejected"
LOADED = "loaded"


def numbered_lines(files: DataFrame) -> DataFrame:
    """Splits whole-file text rows (``value`` plus the file ``_metadata``) into numbered lines:
    ``file_name`` (``<relation>/<file>``), ``line_no`` (from 1), ``line``, ``received_at``
    (the file's modification time). A final line break ends the last line; it does
    not start an empty one. A folder with one part file counts as a file of its name."""
    path = F.regexp_replace("_metadata.file_path", "/part-[^/]*$", "")
    named = files.select(
        F.regexp_extract(path, "[^/]+/[^/]+$", 0).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.regexp_replace(F.col("value"), r"\r?\n\z", "").alias("text"),
    )
    lines = named.select(
        "file_name",
        "received_at",
        F.posexplode(F.split(F.col("text"), r"\r?\n", -1)).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "received_at")


def read_files(spark, root: str) -> DataFrame:
    """The lines of the delimited files under ``root/<relation>/``, in the feed-line shape.

    Each file is read whole (``wholetext``) so that line numbers are exact; a file
    is one task's input, so files are expected to be of moderate size.
    """
    files = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    return numbered_lines(files.load(root))


def read_large_files(spark, relation: str, path: str) -> DataFrame:
    """The lines of one delimited file, or of a folder of them, in the feed-line shape.

    Files are read in pieces by several tasks, so one may be larger than any worker's
    memory. A line's number is its place in its piece plus the lines of the file's earlier
    pieces; only one count per piece is gathered for that.
    """
    found = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("at"),
    )
    pieces = found.groupBy("path", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(pieces.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "file-pieces")
    top = path.rstrip("/").rsplit("/", 1)[-1]
    name = F.concat(F.lit(f"{relation}/{top}"), F.element_at(F.split("path", f"/{re.escape(top)}", 2), 2))
    return found.join(pieces.drop("n"), ["path", "piece"]).select(
        name.alias("file_name"),
        (F.col("at") - F.col("first") + F.col("earlier") + 1).cast("int").alias("line_no"),
        "line",
        "received_at",
    )


def header_line(relation: str) -> str:
    """The header line a csv file of ``relation`` may start with."""
    return ",".join(name for name, _ in schemas.LAYOUTS[relation])


def _split(rows: DataFrame) -> DataFrame:
    """``rows`` with the fields of each line as ``_fields``."""
    is_tbl = F.col("file_name").rlike(TBL)
    fields = F.when(is_tbl, tbl_fields(F.col("line"))).otherwise(csv_fields(F.col("line")))
    # Exploding a one-element array yields the same row once, but as a Generate
    # node: the optimizer cannot inline the tokenizer into the many expressions
    # (and pushed-down filters) that read the fields, so each line is split once.
    return rows.select("*", F.explode(F.array(fields)).alias("_fields"))


def _values(relation: str) -> list[Column]:
    """The typed columns of a split line of ``relation``, null where the field count is wrong."""
    layout, f = schemas.LAYOUTS[relation], F.col("_fields")
    whole = F.coalesce(F.size(f) == len(layout), F.lit(False))
    return [F.when(whole, typed(F.get(f, i), dtype)[0]).alias(name) for i, (name, dtype) in enumerate(layout)]


def _first_failure(relation: str) -> Column:
    """What is wrong with a split line first, as ``reason`` and ``field``; null if nothing is."""
    layout, f = schemas.LAYOUTS[relation], F.col("_fields")
    found = lambda reason, field: F.struct(reason.alias("reason"), field.cast("string").alias("field"))
    whole = F.coalesce(F.size(f) == len(layout), F.lit(False))
    failures = [(name, typed(F.get(f, i), dtype)[1]) for i, (name, dtype) in enumerate(layout)]
    each = [F.when(fail.isNotNull(), found(fail, F.lit(name))) for name, fail in failures if fail is not None]
    return F.when(~whole, found(F.lit(FIELD_COUNT), F.lit(None))).otherwise(F.coalesce(*each))


def _plainly_whole(relation: str) -> Column:
    """Whether one look at a line shows that all its fields are there and of their types.

    Most well-formed lines pass; for any other, the fields are checked one by one.
    """
    types = [dtype for _, dtype in schemas.LAYOUTS[relation]]
    piped = "".join(plain_field(t, "|") + r"\|" for t in types)
    line, is_tbl = F.col("line"), F.col("file_name").rlike(TBL)
    return F.when(is_tbl, line.rlike(f"^{piped}$")).otherwise(line.rlike(f"^{','.join(plain_field(t, ',') for t in types)}$"))


def _judged(rows: DataFrame, failure: Column, whole: Column, header: Column) -> DataFrame:
    """Split lines with ``status``, ``reason`` and ``field``.

    The failure is exploded like the fields, so that each field is checked once, however
    many columns are taken from the outcome.
    """
    skipped = F.col("line").rlike(r"^\s*$") | (F.col("line") == header)
    bad = F.when(~(skipped | whole), failure)
    rows = rows.select("*", F.explode(F.array(F.struct(skipped.alias("skipped"), bad.alias("bad")))).alias("_outcome"))
    status = F.when(F.col("_outcome.skipped"), SKIPPED).when(F.col("_outcome.bad").isNotNull(), REJECTED).otherwise(LOADED)
    return rows.select(
        "*", status.alias("status"), F.col("_outcome.bad.reason").alias("reason"), F.col("_outcome.bad.field").alias("field")
    )


LINE = ["file_name", "line_no", "received_at", "line"]


def classify(feed: DataFrame, relation: str) -> DataFrame:
    """Parses the feed lines of one relation.

    Output: ``file_name, line_no, received_at, line, relation, status, reason,
    field`` and the relation's typed columns, which are complete only when
    ``status`` is loaded (a rejected line may carry some typed fields).
    """
    rows = _split(feed.where(F.col("file_name").startswith(relation + "/")))
    rows = _judged(rows, _first_failure(relation), _plainly_whole(relation), F.lit(header_line(relation)))
    return rows.select(*LINE, F.lit(relation).alias("relation"), "status", "reason", "field", *_values(relation))


def classify_all(feed: DataFrame) -> DataFrame:
    """Parses the feed lines of all relations in one pass.

    Output: like :func:`classify`, with a line's typed columns in a struct named after its
    relation, which is null unless ``status`` is loaded; the other relations' are null.
    """
    own = {r: F.col("file_name").startswith(r + "/") for r in RELATIONS}
    relation = F.coalesce(*[F.when(is_own, F.lit(r)) for r, is_own in own.items()])
    rows = _split(feed.select(*LINE, relation.alias("relation")).where(F.col("relation").isNotNull()))
    of = lambda each: F.coalesce(*[F.when(F.col("relation") == r, each(r)) for r in RELATIONS])
    rows = _judged(rows, of(_first_failure), of(_plainly_whole), of(lambda r: F.lit(header_line(r))))
    typed_rows = [
        F.when((F.col("relation") == r) & (F.col("status") == LOADED), F.struct(*_values(r))).alias(r) for r in RELATIONS
    ]
    return rows.select(*LINE, "relation", "status", "reason", "field", *typed_rows)


def scan(feed: DataFrame, relation: str) -> DataFrame:
    """Well-formed lines of one relation as typed rows: ``file_name, line_no`` and the layout."""
    names = [n for n, _ in schemas.LAYOUTS[relation]]
    return classify(feed, relation).where(F.col("status") == LOADED).select("file_name", "line_no", *names)


def rejects(feed: DataFrame) -> DataFrame:
    """Every malformed line of every relation, with the reason and first offending field."""
    return rejected(classify_all(feed))


def parsed_relations(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed customer, orders and lineitem rows of the feed, in that order."""
    return scan(feed, "customer"), scan(feed, "orders"), scan(feed, "lineitem")


def loaded(classified: DataFrame, relation: str) -> DataFrame:
    """The typed rows of one relation among already classified lines (see :func:`classify_all`)."""
    rows = classified.where((F.col("relation") == relation) & (F.col("status") == LOADED))
    return rows.select("file_name", "line_no", f"{relation}.*")


def rejected(classified: DataFrame) -> DataFrame:
    """The malformed lines among already classified ones, as :func:`rejects` lists them."""
    rows = classified.where(F.col("status") == REJECTED)
    return rows.select("file_name", "line_no", "relation", "reason", "field", "line")
