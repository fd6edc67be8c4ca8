"""CSV reading of extract files held as a table of lines.

An extract file arrives as rows (file_name, line_no, line).  Read as CSV,
line 1 of a file is its header; a double-quoted field may hold commas,
doubled quotes and line feeds, so one record may span several lines; a
trailing carriage return is not data and a blank line outside quotes is no
record.

Which lines start a record depends on the quoting state at the start of
each line, which depends on every earlier line of the file.  Instead of
sending a whole file through one task, the state is found with a
distributed prefix scan:

* each line is a function from the state at its start (outside or inside
  quotes) to the state at its end; it is found with two regular
  expressions, JVM-side;
* lines are cut into chunks of `CHUNK_LINES`; a window per chunk composes
  the functions of the lines before each line, for both possible entry
  states;
* a small window over the chunk summaries gives each chunk its real entry
  state and the start of the record open at its beginning;
* the state scan runs over narrow rows (file, line number, three flags)
  and leaves a list of exceptions: the lines of records that span several
  lines.  The list is checkpointed once to the shared folder, so the
  regular expressions and windows run once however many consumers the
  records have.  Only the text of listed lines moves, grouped by file and
  first line; all other text is read where it lies.

Fields are then cut with one regular expression and unquoted with
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markreg.layout import REGISTER_COLUMNS
from markreg.operators.joins import small_side
from markreg.session import checkpointed

# Lines per scan chunk: bounds the rows one window task sorts.
CHUNK_LINES = 1 << 13
# Lines of multi-line records that are known to every task, at most; a longer list is joined by a shuffle.
LISTED_LINES = 1_000_000

# One field when the state is outside quotes: a closed quoted field (text
# after its closing quote is literal), an unquoted field, or nothing.
_FIELD_OUTSIDE = r'(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|)'
# A quoted field left open at the end of the text.
_OPEN_TAIL = r'"(?:[^"]|"")*+\z'
# The line ends inside quotes when it starts outside them.
_OPEN_AFTER_OUTSIDE = rf"^(?:{_FIELD_OUTSIDE},)*+{_OPEN_TAIL}"
# The line ends inside quotes when it starts inside them.
_OPEN_AFTER_INSIDE = rf'^(?:[^"]|"")*+(?:\z|"[^,]*+,(?:{_FIELD_OUTSIDE},)*+{_OPEN_TAIL})'
# One field of a whole record, starting at the record start or after a comma.
_RECORD_FIELD = r'(?:^|(?<=,))("(?:[^"]|"")*+"[^,]*+|"(?:[^"]|"")*+\z|[^",][^,]*+|)'


def _text(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def _prefix_state(flip_before: Column, const_before: Column, entry: Column) -> Column:
    """Quote state before a row, from the composed functions of the rows before it.

    `const_before` is the last constant function (struct of its value and
    the flips counted before it) or NULL; `flip_before` counts negations.
    """
    with_const = (const_before["value"].cast("int") + flip_before - const_before["flips"]) % 2 == 1
    without_const = (entry.cast("int") + flip_before) % 2 == 1
    return F.when(const_before.isNotNull(), with_const).otherwise(without_const)


def line_flags(lines: DataFrame) -> DataFrame:
    """Per data line: its chunk, and the quote state at its end for both start states.

    Narrow rows: the text is read and matched in the scan stage and does
    not travel through the shuffles of the state scan.
    """
    text = _text(F.col("line"))
    return lines.filter(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        ((F.col("line_no") - 2) / F.lit(CHUNK_LINES)).cast("long").alias("chunk"),
        text.rlike(_OPEN_AFTER_OUTSIDE).alias("end_out"),
        text.rlike(_OPEN_AFTER_INSIDE).alias("end_in"),
    )


def line_states(lines: DataFrame) -> DataFrame:
    """Quote state at the start and end of every data line, and the first line of its record."""
    body = line_flags(lines)
    is_const = F.col("end_out") == F.col("end_in")
    is_flip = ~is_const & F.col("end_out")

    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    body = body.withColumn("flips", F.coalesce(F.sum(is_flip.cast("int")).over(before), F.lit(0)))
    body = body.withColumn(
        "const_before",
        F.last(F.when(is_const, F.struct(F.col("end_out").alias("value"), F.col("flips"))), ignorenulls=True).over(
            before
        ),
    )
    body = body.withColumn("in0", _prefix_state(F.col("flips"), F.col("const_before"), F.lit(False)))
    body = body.withColumn("in1", _prefix_state(F.col("flips"), F.col("const_before"), F.lit(True)))
    body = body.withColumn("after0", F.when(F.col("in0"), F.col("end_in")).otherwise(F.col("end_out")))
    body = body.withColumn("after1", F.when(F.col("in1"), F.col("end_in")).otherwise(F.col("end_out")))
    body = body.withColumn("start0", F.max(F.when(~F.col("in0"), F.col("line_no"))).over(upto))
    body = body.withColumn("start1", F.max(F.when(~F.col("in1"), F.col("line_no"))).over(upto))

    chunks = (
        body.groupBy("file_name", "chunk")
        .agg(
            F.max_by(F.struct("after0", "after1"), "line_no").alias("out"),
            F.max("start0").alias("last_start0"),
            F.max("start1").alias("last_start1"),
        )
        .select(
            "file_name",
            "chunk",
            F.col("out.after0").alias("end_out"),
            F.col("out.after1").alias("end_in"),
            "last_start0",
            "last_start1",
        )
    )
    c_const = F.col("end_out") == F.col("end_in")
    c_flip = ~c_const & F.col("end_out")
    per_file = Window.partitionBy("file_name").orderBy("chunk")
    c_before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("flips", F.coalesce(F.sum(c_flip.cast("int")).over(c_before), F.lit(0)))
    chunks = chunks.withColumn(
        "const_before",
        F.last(F.when(c_const, F.struct(F.col("end_out").alias("value"), F.col("flips"))), ignorenulls=True).over(
            c_before
        ),
    )
    chunks = chunks.withColumn("entry", _prefix_state(F.col("flips"), F.col("const_before"), F.lit(False)))
    chunks = chunks.withColumn(
        "carry_start",
        F.max(F.when(F.col("entry"), F.col("last_start1")).otherwise(F.col("last_start0"))).over(c_before),
    ).select("file_name", "chunk", "entry", "carry_start")

    joined = body.join(chunks, ["file_name", "chunk"])
    entry = F.col("entry")
    return joined.select(
        "file_name",
        "line_no",
        F.when(entry, F.col("in1")).otherwise(F.col("in0")).alias("starts_inside"),
        F.when(entry, F.col("after1")).otherwise(F.col("after0")).alias("ends_inside"),
        F.coalesce(F.when(entry, F.col("start1")).otherwise(F.col("start0")), F.col("carry_start")).alias(
            "first_line"
        ),
    )


def _unquote(field: Column, keep_quotes: bool) -> Column:
    """Value of one CSV field: quotes removed, doubled quotes made single, '' as NULL.

    With `keep_quotes`, a field with text after its closing quote stays as it is.
    """
    inner = F.regexp_extract(field, r'(?s)^"((?:[^"]|"")*+)', 1)
    after = F.regexp_extract(field, r'(?s)^"(?:[^"]|"")*+"(.*)\z', 1)
    quoted = field.startswith('"') & (after == "") if keep_quotes else field.startswith('"')
    value = F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(field)
    return F.nullif(value, F.lit(""))


def csv_fields(record: Column, keep_quotes: bool = False) -> Column:
    """The unquoted values of a whole record, empty ones NULL."""
    return F.transform(F.regexp_extract_all(record, F.lit(_RECORD_FIELD), 1), lambda field: _unquote(field, keep_quotes))


def csv_records(lines: DataFrame, keep_quotes: bool = False) -> DataFrame:
    """CSV records of extract files given as lines (file_name, line_no, line).

    One row per record: file_name, line_no (its first line), record (raw
    text, lines joined by line feeds), n_fields and fields (array of
    unquoted values, empty ones NULL).  Runs the state scan eagerly and
    checkpoints its list of exceptions; everything after it stays lazy.
    With `keep_quotes`, a field with text after its closing quote keeps its
    quotes.
    """
    texts = lines.filter(F.col("line_no") > 1).select("file_name", "line_no", _text(F.col("line")).alias("text"))
    spanning = line_states(lines).filter(F.col("starts_inside") | F.col("ends_inside"))
    listed = small_side(
        checkpointed(lines.sparkSession, spanning.select("file_name", "line_no", "first_line")), LISTED_LINES
    )
    single = (
        texts.filter(F.col("text") != "")
        .join(listed, ["file_name", "line_no"], "left_anti")
        .select("file_name", "line_no", F.col("text").alias("record"))
    )
    multi = (
        texts.join(listed, ["file_name", "line_no"])
        .groupBy("file_name", F.col("first_line").alias("line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select("file_name", "line_no", F.array_join(F.col("parts.text"), "\n").alias("record"))
    )
    records = single.unionByName(multi)
    return records.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "record",
        csv_fields(F.col("record"), keep_quotes).alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def register_values(fields: Column) -> list[Column]:
    """The 58 register columns taken by position from a field array."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(REGISTER_COLUMNS)]


def read_csv_lines(lines: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Register rows of extract files read as CSV with a header line.

    Columns take the 58 register names by position, whatever the header
    spells; missing trailing fields are NULL, extra fields dropped.
    """
    records = csv_records(lines)
    origin = [F.col("file_name")] if keep_file_name else []
    return records.select(*register_values(F.col("fields")), *origin)
