"""Log operators: selection by label and pattern, the dashboard search, parsing,
stack-trace grouping and template mining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.functions.logline import json_fields, rfc3339_micros, tag_parts
from patchwork.operators.decode import fence
from patchwork.operators.ordered import next_values_after
from patchwork.session import prepare

POSITION = ("path", "line_no")
# Line numbers per chunk when scanning a file in line order.
LINE_CHUNK = 1 << 16

# A dotted Java class name ending in Exception or Error, then a colon or the end.
EXCEPTION_HEAD = r"^((?:[A-Za-z_$][A-Za-z0-9_$]*\.)+[A-Za-z0-9_$]*(?:Exception|Error))(?::|$)"
# A stack frame line: a tab, "at" and a space.
STACK_FRAME = "^\tat "

# Variable parts of log text, masked in this order to learn message templates.
TEMPLATE_MASKS = (
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?\b", "<ip>"),
    (r"\b[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+Z?\b", "<time>"),
    (r"\b(?:0x)?[0-9a-fA-F]{12,}\b", "<hex>"),
    (r"\"[^\"]*\"|'[^']*'", "<str>"),
    # A whole token mixing digits with letters or dashes, such as a container name.
    (r"(?<=^|\s)(?=\S*[0-9])(?=\S*[A-Za-z-])[A-Za-z0-9_.:/-]+(?=\s|$)", "<id>"),
    (r"(?<![A-Za-z_])-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", "<num>"),
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One line per file position; if copies ever differ the smallest text is kept."""
    return lines.groupBy(*POSITION).agg(F.min("line").alias("line"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the flattened JSON fields of each line."""
    prepare(lines.sparkSession)
    return fence(lines.withColumn("_f", json_fields(F.col("line")))).select("*", "_f.*").drop("_f")


def parse_container_lines(lines: DataFrame) -> DataFrame:
    """Time, stream, output and tag parts of each line; null fields for non-JSON lines."""
    fields = with_fields(lines)
    return fields.select(
        *POSITION,
        rfc3339_micros(F.col("time")).alias("ts"),
        "stream",
        F.col("log").alias("output"),
        tag_parts(F.col("attrs_tag")).alias("_t"),
    ).select(*POSITION, "ts", "stream", "output", "_t.*")


def select_lines(lines: DataFrame, label_col: str, label: str, value: str, pattern: str) -> DataFrame:
    """Lines whose label equals `value` (a missing label counts as empty) and whose
    raw text matches `pattern` anywhere."""
    label_value = F.coalesce(F.col(label_col)[label], F.lit(""))
    return lines.where((label_value == value) & F.col("line").rlike(pattern))


def search_lines(lines: DataFrame, pattern: str, name: str, exclude=("prometheus", "loki"),
                 label: tuple[str, str] | None = None, label_col: str = "labels") -> DataFrame:
    """The dashboard search: keep lines carrying the `label` (key, value) when given,
    drop lines containing an excluded word (anywhere in the raw line), keep lines
    matching `pattern` anywhere, then keep lines whose container tag matches
    `.*name.*` in full (a missing tag is the empty string)."""
    prepare(lines.sparkSession)
    keep = F.lit(True)
    if label is not None:
        keep = keep & (F.coalesce(F.col(label_col)[label[0]], F.lit("")) == label[1])
    for word in exclude:
        keep = keep & ~F.col("line").contains(word)
    keep = keep & F.col("line").rlike(pattern)
    tagged = lines.where(keep).withColumn("tag", F.coalesce(json_fields(F.col("line"))["attrs_tag"], F.lit("")))
    return tagged.where(F.col("tag").rlike("^(?:.*" + name + ".*)$"))


def exception_groups(parsed: DataFrame) -> DataFrame:
    """Each exception line with the number of stack-frame lines directly after it.

    Frames are counted without ordering whole files: runs of consecutive frame lines
    are found by self-joins on the unique position (line_no - 1, line_no + 1), and
    each run start is matched with its end, the next run marker, by a chunked scan
    over the markers only (two rows per run)."""
    heads = parsed.select(*POSITION, F.regexp_extract(F.col("output"), EXCEPTION_HEAD, 1).alias("exception")).where(
        F.col("exception") != ""
    )
    frames = parsed.where(F.col("output").rlike(STACK_FRAME)).select(*POSITION)
    prev = frames.select("path", (F.col("line_no") + 1).alias("line_no"), F.lit(True).alias("after_frame"))
    nxt = frames.select("path", (F.col("line_no") - 1).alias("line_no"), F.lit(True).alias("before_frame"))
    marked = frames.join(prev, list(POSITION), "left").join(nxt, list(POSITION), "left")
    starts = marked.where(F.col("after_frame").isNull()).select(*POSITION, F.lit(0).alias("kind"))
    ends = marked.where(F.col("before_frame").isNull()).select(*POSITION, F.lit(1).alias("kind"))
    markers = starts.unionByName(ends).select(
        "*", F.struct("line_no", "kind").alias("_ord"), F.floor(F.col("line_no") / LINE_CHUNK).cast("bigint").alias("_chunk")
    )
    paired = next_values_after(markers, ["path"], "_ord", "_chunk", ["line_no"])
    runs = paired.where(F.col("kind") == 0).select(
        "path", (F.col("line_no") - 1).alias("line_no"), (F.col("line_no_next") - F.col("line_no") + 1).alias("frames")
    )
    return heads.join(runs, list(POSITION), "left").select(
        *POSITION, "exception", F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames")
    )


MALFORMED_TEMPLATE = "<malformed json>"


def template_of(text: Column) -> Column:
    """The text with its variable tokens masked and white space collapsed."""
    out = F.regexp_replace(text, r"\s+$", "")
    for pattern, mask in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, mask)
    return F.regexp_replace(out, r"\s+", " ")


def mine_templates(lines: DataFrame) -> DataFrame:
    """Lines per template, with the containers that logged it and one example. The
    text is a line's `log` field when it is JSON, the raw line when it is plain text,
    and lines that start like JSON but do not parse share one template."""
    fields = with_fields(lines)
    broken = F.col("json_error") & F.ltrim(F.col("line")).rlike(r"^[\[{]")
    text = F.when(broken, F.lit(MALFORMED_TEMPLATE)).otherwise(F.coalesce(F.col("log"), F.col("line")))
    container = tag_parts(F.col("attrs_tag"))["container_name"]
    return (
        fields.select(template_of(text).alias("template"), container.alias("container_name"), text.alias("example"))
        .groupBy("template")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("container_name").alias("containers"),
            F.min("example").alias("example"),
        )
    )
