"""Jobs over ``text_files``: one row per input file of a corpus, ``body`` its content.

Each job reads the table itself (pruned to the columns it needs), splits bodies into
lines, and runs the operators of ``corpusflow.operators``.  Jobs that deliver text
files take an ``output`` folder; when it is omitted they write to a fresh run folder
below the session's checkpoint root, and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.functions.exports import parse_bigram_line
from corpusflow.operators import keyed as K
from corpusflow.operators import text as X
from corpusflow.session import checkpoint_root, materialize, work_folder
from corpusflow.sources import text_folders as io
from corpusflow.sources.byte_ranges import read_lines_with_offsets
from corpusflow.sources.lines import file_lines, file_lines_with_offsets
from corpusflow.sources.tables import read_table


def corpus_lines(spark: SparkSession, tables: str, *carry: str) -> DataFrame:
    """``(carry..., line_no, line)`` for every line of every file."""
    return file_lines(read_table(spark, tables, "text_files", *carry, "body"), *carry)


# ---------------------------------------------------------------- line tables


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every file, numbered from 1, blank lines kept."""
    return corpus_lines(spark, tables, "file_id")


def line_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with the UTF-8 byte offset at which it starts in its file."""
    files = read_table(spark, tables, "text_files", "file_id", "body")
    return file_lines_with_offsets(files).select("file_id", "offset", "line")


def case_folded_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line lower-cased by the full Unicode mapping, as word count's case option does."""
    return corpus_lines(spark, tables, "file_id").transform(X.case_fold)


def directory_union_lines(
    spark: SparkSession, tables: str, dirs: Sequence[str] = ("/corpus/plays", "/corpus/cuentos")
) -> DataFrame:
    """Lines with byte offsets of the files of several directories, as one bag."""
    files = read_table(spark, tables, "text_files", "file_id", "dir", "path", "body").where(
        F.col("dir").isin(sorted(set(dirs)))
    )
    return file_lines_with_offsets(files, "path").select("path", "offset", "line")


# ---------------------------------------------------------------- tokens and pairs


def boundary_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Word and punctuation tokens of every line with their positions."""
    lines = corpus_lines(spark, tables, "file_id")
    return X.boundary_tokens(lines, ["file_id", "line_no"], positions=True)


def whitespace_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace-separated pieces of every line with their positions."""
    lines = corpus_lines(spark, tables, "file_id")
    return X.whitespace_tokens(lines, ["file_id", "line_no"], positions=True)


def clean_bigram_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean adjacent word pair of every line, before counting."""
    lines = corpus_lines(spark, tables, "file_id")
    return X.clean_pairs(lines, ["file_id", "line_no"], positions=True)


# ---------------------------------------------------------------- word counts


def word_counts(spark: SparkSession, tables: str, case_sensitive: bool = True) -> DataFrame:
    """``(word, n)`` over all lines of all files."""
    return X.word_count(corpus_lines(spark, tables, "file_id"), case_sensitive=case_sensitive)


def export_counts(counts: DataFrame, output: str) -> DataFrame:
    """Write ``(word, n)`` as text lines and return the same rows.

    The rows come from a Parquet copy that the text is written from: a text reader drops a
    byte-order mark at the start of a file, even where it is a word of its own.
    """
    if io.path_exists(counts.sparkSession, output):
        raise FileExistsError(f"{output} already exists")
    kept = materialize(counts, "counts")
    io.write_kv(kept, "word", "n", output)
    return kept


def word_count(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Case-sensitive word count, also written as ``word<TAB>n`` text."""
    return export_counts(word_counts(spark, tables), output or work_folder(spark, "word_count"))


def word_count_folded(
    spark: SparkSession, tables: str, output: str | None = None, case_sensitive: bool = False
) -> DataFrame:
    """Word count with a case option (lines lower-cased unless ``case_sensitive``)."""
    return export_counts(word_counts(spark, tables, case_sensitive), output or work_folder(spark, "word_count_folded"))


def word_count_by_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive word counts per input directory."""
    return X.word_count(corpus_lines(spark, tables, "file_id", "dir"), ["dir"])


def word_count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive term frequencies of each file."""
    return X.word_count(corpus_lines(spark, tables, "file_id"), ["file_id"])


def word_count_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts with each word's 1-based position in UTF-8 byte order.

    The counts are range-partitioned and sorted; a position is the number of words
    in earlier partitions plus the row's index in its own partition.  Only one row
    per partition (its size) is gathered, so no step holds the whole vocabulary.
    """
    counts = word_counts(spark, tables)
    ordered = (
        counts.repartitionByRange("word")
        .sortWithinPartitions("word")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    starts = sizes.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    # The partitions are in key order and positions grow with the key, so sorting
    # inside each partition gives the global order without another range shuffle.
    return (
        ordered.join(F.broadcast(starts), "_part")
        .select((F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("position"), "word", "n")
        .sortWithinPartitions("position")
    )


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Number of files each folded alphanumeric word occurs in."""
    return X.document_frequency(corpus_lines(spark, tables, "file_id"), "file_id")


def folded_word_counts(spark: SparkSession, tables: str, by: Sequence[str] = ()) -> DataFrame:
    return X.alnum_word_count(corpus_lines(spark, tables, "file_id", *by), by)


def top_words(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent folded words, count descending then word ascending."""
    counts = folded_word_counts(spark, tables)
    top = K.global_top_n(counts, [F.col("n").desc(), F.col("word").asc()], n)
    return top.select(F.col("rank").cast("int"), "word", "n")


def top_words_per_directory(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent folded words of each directory."""
    counts = folded_word_counts(spark, tables, ["dir"])
    top = K.top_n_per_key(counts, ["dir"], [F.col("n").desc(), F.col("word").asc()], n)
    return top.select("dir", F.col("rank").cast("int"), "word", "n")


def initial_counts(spark: SparkSession, tables: str, by: Sequence[str] = ()) -> DataFrame:
    return X.initial_count(corpus_lines(spark, tables, "file_id", *by), by)


def initial_count(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Folded tokens per first letter or digit, written as ``initial<TAB>n`` text."""
    out = output or work_folder(spark, "initial_count")
    io.write_kv(initial_counts(spark, tables), "initial", "n", out)
    return io.read_count_lines(spark, out, key="initial")


def initial_count_by_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Folded tokens per first letter or digit, for each directory."""
    return initial_counts(spark, tables, ["dir"])


# ---------------------------------------------------------------- bigrams and next word


def bigram_counts(spark: SparkSession, tables: str, by: Sequence[str] = ()) -> DataFrame:
    return X.bigram_count(corpus_lines(spark, tables, "file_id", *by), by)


def bigram_count(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Clean adjacent pair counts, kept as a reusable Parquet dataset."""
    out = output or work_folder(spark, "bigram_count")
    bigram_counts(spark, tables).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def pair_key(word: str = "word", next_word: str = "next_word"):
    return F.concat(F.col(word), F.lit("-"), F.col(next_word))


def bigram_count_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Bigram counts as ``word-next<TAB>n`` lines that the second stage reads back."""
    out = output or work_folder(spark, "bigram_count_export")
    io.write_kv(bigram_counts(spark, tables), pair_key(), "n", out)
    return io.read_text_lines(spark, out)


def load_pair_counts(lines: DataFrame) -> DataFrame:
    """Typed ``(word, next_word, n)`` from ``word-next<TAB>n`` lines; bad lines are dropped."""
    return lines.select(parse_bigram_line(F.col("line")).alias("p")).where(F.col("p").isNotNull()).select("p.*")


def most_frequent_next(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each word's successor with the largest positive total; ties to the smallest."""
    totals = K.sum_by_key(pair_counts, [*by, "word", "next_word"])
    return K.argmax_by_key(totals, [*by, "word"], "next_word")


def run_next_word(spark: SparkSession, tables: str, intermediate: str, output: str) -> None:
    """Two-stage next-word job through files.

    Stage one writes ``word-next<TAB>n`` lines to ``intermediate``; stage two starts
    only after that write has committed, reads the folder back and writes
    ``word<TAB>next`` lines to ``output``.  Existing folders make the job fail.
    """
    if io.path_exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    io.write_kv(bigram_counts(spark, tables), pair_key(), "n", intermediate)
    stage_two(spark, intermediate, output, mode="errorifexists")


def stage_two(spark: SparkSession, intermediate: str, output: str, mode: str) -> None:
    best = most_frequent_next(load_pair_counts(io.read_text_lines(spark, intermediate)))
    io.write_kv(best, "word", "next_word", output, mode=mode)


def read_next_words(spark: SparkSession, output: str) -> DataFrame:
    kv = io.read_kv(spark, output)
    return kv.select(F.col("key").alias("word"), F.col("value").alias("next_word"))


def next_word(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Most frequent clean next word of each word, by the two-stage job in ``folder``."""
    base = folder or work_folder(spark, "next_word")
    run_next_word(spark, tables, f"{base}/intermediate", f"{base}/output")
    return read_next_words(spark, f"{base}/output")


def resume_next_word(spark: SparkSession, tables: str, intermediate: str, output: str) -> None:
    """Restart the two-stage job after a stop, reusing a completed first stage.

    A stage-one folder with its success marker is reused; without it stage one runs
    again and replaces its unfinished files.  An unfinished final output is replaced;
    Spark writes the success marker only after every part file has been committed.
    Folders holding anything but Spark part files are never replaced.
    """
    for path in (intermediate, output):
        if not io.holds_only_spark_output(spark, path):
            raise FileExistsError(f"{path} holds files this job did not write")
    if not io.has_success_marker(spark, intermediate):
        io.write_kv(bigram_counts(spark, tables), pair_key(), "n", intermediate, mode="overwrite")
    if not io.has_success_marker(spark, output):
        stage_two(spark, intermediate, output, mode="overwrite")


def next_word_resume(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The two-stage next-word job, resumed in ``folder`` (fresh when omitted)."""
    base = folder or work_folder(spark, "next_word_resume")
    resume_next_word(spark, tables, f"{base}/intermediate", f"{base}/output")
    return read_next_words(spark, f"{base}/output")


def next_word_by_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent clean next word of each word within each directory."""
    return most_frequent_next(bigram_counts(spark, tables, ["dir"]), ["dir"])


def top_next_words(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent clean successors of every word, ranked."""
    counts = bigram_counts(spark, tables)
    top = K.top_n_per_key(counts, ["word"], [F.col("n").desc(), F.col("next_word").asc()], n)
    return top.select("word", F.col("rank").cast("int"), "next_word", "n")


# ---------------------------------------------------------------- identity dump and exports


def identity_line_dump(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every line with its byte offset, globally ordered by offset then line, as text."""
    checkpoint_root(spark)
    out = output or work_folder(spark, "identity_line_dump")
    if io.path_exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    # the checkpoint keeps the sorted partitions in order, so the rows are sorted once
    ordered = line_offsets(spark, tables).select("offset", "line").orderBy("offset", "line").checkpoint()
    ordered.select(io.kv_line("offset", "line")).write.mode("errorifexists").text(out)
    return ordered


def identity_dump_files(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """The identity job over text files: every line of every input file with its
    byte offset, written as ``offset<TAB>line`` in offset order (ties by line)."""
    lines = read_lines_with_offsets(spark, *inputs)
    lines.orderBy("offset", "line").select(io.kv_line("offset", "line")).write.mode("errorifexists").text(output)


def sharded_word_count_export(
    spark: SparkSession, tables: str, output: str | None = None, shards: int = 8
) -> DataFrame:
    """Word counts as ``shards`` key-sorted text shards; returns ``(word, n, shard)``."""
    out = output or work_folder(spark, "sharded_word_count_export")
    counts = materialize(word_counts(spark, tables), "counts")
    io.write_sharded_kv(counts, "word", "n", out, shards)
    return counts.select("word", "n", io.shard_of("word", shards).alias("shard"))


# ---------------------------------------------------------------- reports


def corpus_volume_report(spark: SparkSession, tables: str) -> DataFrame:
    """Eight volume metrics: files, bytes, lines, tokens, distinct tokens, pairs,
    distinct pairs and words with a successor.

    Two scans: file sizes and line counts come from the bodies directly; tokens and
    clean pairs are counted in one tagged aggregation (one shuffle), from which the
    five token and pair metrics are read.
    """
    files = read_table(spark, tables, "text_files", "file_id", "body")
    file_stats = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("bytes"),
        F.coalesce(F.sum(F.size(T.body_lines(F.col("body")))), F.lit(0)).alias("lines"),
    )
    lines = file_lines(files, "file_id")
    tagged = lines.select(
        F.explode(
            F.concat(
                F.transform(
                    T.boundary_tokens(F.col("line")),
                    lambda t: F.struct(F.lit("t").alias("kind"), t.alias("a"), F.lit(None).cast("string").alias("b")),
                ),
                F.transform(
                    T.clean_pair_structs(F.col("line")),
                    lambda p: F.struct(F.lit("p").alias("kind"), p["word"].alias("a"), p["next_word"].alias("b")),
                ),
            )
        ).alias("e")
    ).select("e.*")
    keys = tagged.groupBy("kind", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    is_t, is_p = F.col("kind") == "t", F.col("kind") == "p"
    key_stats = keys.agg(
        F.coalesce(F.sum(F.when(is_t, F.col("n"))), F.lit(0)).alias("tokens"),
        F.count(F.when(is_t, F.lit(1))).alias("distinct_tokens"),
        F.coalesce(F.sum(F.when(is_p, F.col("n"))), F.lit(0)).alias("pairs"),
        F.count(F.when(is_p, F.lit(1))).alias("distinct_pairs"),
        F.count_distinct(F.when(is_p, F.col("a"))).alias("words_with_successor"),
    )
    file_part = file_stats.select(*[F.col(c).cast("long").alias(c) for c in file_stats.columns])
    key_part = key_stats.select(*[F.col(c).cast("long").alias(c) for c in key_stats.columns])
    return file_part.unpivot([], file_part.columns, "metric", "n").unionByName(
        key_part.unpivot([], key_part.columns, "metric", "n")
    )


def file_format_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: BOM, line-end style, final terminator, line count and UTF-8 size."""
    files = read_table(spark, tables, "text_files", "file_id", "body")
    body = F.col("body")
    crlf = F.size(F.regexp_extract_all(body, F.lit(r"\r\n"), 0))
    cr = F.size(F.regexp_extract_all(body, F.lit(r"\r(?!\n)"), 0))
    lf = F.size(F.regexp_extract_all(body, F.lit(r"(?<!\r)\n"), 0))
    kinds = (crlf > 0).cast("int") + (cr > 0).cast("int") + (lf > 0).cast("int")
    line_ends = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(crlf > 0, "crlf")
        .when(cr > 0, "cr")
        .otherwise("lf")
    )
    return files.select(
        "file_id",
        body.startswith(T.BOM).alias("has_bom"),
        line_ends.alias("line_ends"),
        ((body != "") & (body.endswith("\n") | body.endswith("\r"))).alias("ends_with_terminator"),
        F.size(T.body_lines(body)).cast("long").alias("lines"),
        F.octet_length(body).cast("long").alias("bytes"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# Each constant computes one job's rows in DuckDB over views named like the tables;
# the tests compare them with the Spark plans.  They share the line and token rules
# through the same patterns as ``corpusflow.functions.text``.

_FILE_LINES_SQL = rf"""
file_split AS (
  SELECT file_id, dir, path, body,
         string_split_regex(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                            '{T.LINE_BREAK}') AS parts,
         regexp_extract_all(body, '({T.LINE_BREAK})', 1) AS brks,
         CASE WHEN starts_with(body, chr(65279)) THEN 3 ELSE 0 END AS bom
  FROM text_files),
file_arr AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[]
                 WHEN suffix(body, chr(10)) OR suffix(body, chr(13)) THEN parts[1:len(parts) - 1]
                 ELSE parts END AS arr
  FROM file_split),
lines AS (
  SELECT file_id, dir, path, bom, brks, unnest(arr) AS line, unnest(range(1, len(arr) + 1)) AS line_no
  FROM file_arr)"""

# Full lower-casing with the final-sigma rule and the two-character lower form of
# dotted capital I, which DuckDB's one-to-one mapping lacks.
_FOLD = "lower(replace(regexp_replace({x}, '(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g'), 'İ', 'i' || chr(775)))"

_TOKENS_SQL = rf"""
toks AS (
  SELECT file_id, dir, line_no, regexp_extract_all(line, '{T.BOUNDARY_TOKEN}') AS t FROM lines),
tokens AS (
  SELECT file_id, dir, line_no, unnest(t) AS token, unnest(range(1, len(t) + 1)) AS pos FROM toks)"""

_FOLDED_TOKENS_SQL = rf"""
ftoks AS (
  SELECT file_id, dir, line_no, regexp_extract_all({_FOLD.format(x="line")}, '{T.BOUNDARY_TOKEN}') AS t FROM lines),
ftokens AS (
  SELECT file_id, dir, unnest(t) AS token FROM ftoks)"""

_PAIRS_SQL = rf"""
ws AS (
  SELECT file_id, dir, line_no, list_filter(string_split_regex(line, '{T.SPACE_RUN}'), lambda x: x <> '') AS t
  FROM lines),
wsi AS (
  SELECT file_id, dir, line_no, t, unnest(range(1, len(t))) AS pos FROM ws),
pairs AS (
  SELECT file_id, dir, line_no, pos, t[pos] AS word, t[pos + 1] AS next_word FROM wsi
  WHERE regexp_matches(t[pos], '{T.CLEAN_WORD}') AND regexp_matches(t[pos + 1], '{T.CLEAN_WORD}'))"""

TEXT_LINES_SQL = f"WITH {_FILE_LINES_SQL} SELECT file_id, line_no::BIGINT AS line_no, line FROM lines"

LINE_OFFSETS_SQL = f"""WITH {_FILE_LINES_SQL}
SELECT file_id,
       (CASE WHEN line_no = 1 THEN 0 ELSE bom + coalesce(sum(strlen(line) + coalesce(length(brks[line_no]), 0)) OVER (
            PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END)::BIGINT
         AS "offset",
       line
FROM lines"""

CASE_FOLDED_LINES_SQL = f"""WITH {_FILE_LINES_SQL}
SELECT file_id, line_no::BIGINT AS line_no, {_FOLD.format(x="line")} AS line FROM lines"""

BOUNDARY_TOKENS_SQL = f"""WITH {_FILE_LINES_SQL}, {_TOKENS_SQL}
SELECT file_id, line_no::BIGINT AS line_no, pos::BIGINT AS pos, token FROM tokens"""

WHITESPACE_TOKENS_SQL = f"""WITH {_FILE_LINES_SQL},
ws AS (SELECT file_id, line_no, list_filter(string_split_regex(line, '{T.SPACE_RUN}'), lambda x: x <> '') AS t FROM lines)
SELECT file_id, line_no::BIGINT AS line_no, unnest(range(1, len(t) + 1))::BIGINT AS pos, unnest(t) AS token FROM ws"""

CLEAN_BIGRAM_PAIRS_SQL = f"""WITH {_FILE_LINES_SQL}, {_PAIRS_SQL}
SELECT file_id, line_no::BIGINT AS line_no, pos::BIGINT AS pos, word, next_word FROM pairs"""

WORD_COUNT_SQL = f"""WITH {_FILE_LINES_SQL}, {_TOKENS_SQL}
SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token"""

WORD_COUNT_FOLDED_SQL = f"""WITH {_FILE_LINES_SQL}, {_FOLDED_TOKENS_SQL}
SELECT token AS word, count(*)::BIGINT AS n FROM ftokens GROUP BY token"""

WORD_COUNT_BY_DIRECTORY_SQL = f"""WITH {_FILE_LINES_SQL}, {_TOKENS_SQL}
SELECT dir, token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY dir, token"""

WORD_COUNT_PER_FILE_SQL = f"""WITH {_FILE_LINES_SQL}, {_TOKENS_SQL}
SELECT file_id, token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY file_id, token"""

WORD_COUNT_SORTED_SQL = f"""WITH {_FILE_LINES_SQL}, {_TOKENS_SQL},
c AS (SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token)
SELECT row_number() OVER (ORDER BY word)::BIGINT AS position, word, n FROM c"""

DOCUMENT_FREQUENCY_SQL = f"""WITH {_FILE_LINES_SQL}, {_FOLDED_TOKENS_SQL}
SELECT token AS word, count(DISTINCT file_id)::BIGINT AS files FROM ftokens
WHERE regexp_matches(token, '{T.ALNUM_CHAR}') GROUP BY token"""

TOP_WORDS_SQL = f"""WITH {_FILE_LINES_SQL}, {_FOLDED_TOKENS_SQL},
c AS (SELECT token AS word, count(*)::BIGINT AS n FROM ftokens WHERE regexp_matches(token, '{T.ALNUM_CHAR}') GROUP BY token),
r AS (SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM c)
SELECT rank, word, n FROM r WHERE rank <= 100"""

TOP_WORDS_PER_DIRECTORY_SQL = f"""WITH {_FILE_LINES_SQL}, {_FOLDED_TOKENS_SQL},
c AS (SELECT dir, token AS word, count(*)::BIGINT AS n FROM ftokens WHERE regexp_matches(token, '{T.ALNUM_CHAR}')
      GROUP BY dir, token),
r AS (SELECT dir, row_number() OVER (PARTITION BY dir ORDER BY n DESC, word)::INTEGER AS rank, word, n
      FROM c)
SELECT dir, rank, word, n FROM r WHERE rank <= 10"""

INITIAL_COUNT_SQL = f"""WITH {_FILE_LINES_SQL}, {_FOLDED_TOKENS_SQL},
i AS (SELECT regexp_extract(token, '{T.ALNUM_CHAR}', 0) AS initial FROM ftokens)
SELECT initial, count(*)::BIGINT AS n FROM i WHERE initial <> '' GROUP BY initial"""

INITIAL_COUNT_BY_DIRECTORY_SQL = f"""WITH {_FILE_LINES_SQL}, {_FOLDED_TOKENS_SQL},
i AS (SELECT dir, regexp_extract(token, '{T.ALNUM_CHAR}', 0) AS initial FROM ftokens)
SELECT dir, initial, count(*)::BIGINT AS n FROM i WHERE initial <> '' GROUP BY dir, initial"""

BIGRAM_COUNT_SQL = f"""WITH {_FILE_LINES_SQL}, {_PAIRS_SQL}
SELECT word, next_word, count(*)::BIGINT AS n FROM pairs GROUP BY word, next_word"""

BIGRAM_COUNT_EXPORT_SQL = f"""WITH {_FILE_LINES_SQL}, {_PAIRS_SQL}
SELECT word || '-' || next_word || chr(9) || count(*)::VARCHAR AS line FROM pairs GROUP BY word, next_word"""

NEXT_WORD_SQL = f"""WITH {_FILE_LINES_SQL}, {_PAIRS_SQL},
c AS (SELECT word, next_word, count(*) AS n FROM pairs GROUP BY word, next_word),
r AS (SELECT word, next_word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS k
      FROM c)
SELECT word, next_word FROM r WHERE k = 1"""

NEXT_WORD_BY_DIRECTORY_SQL = f"""WITH {_FILE_LINES_SQL}, {_PAIRS_SQL},
c AS (SELECT dir, word, next_word, count(*) AS n FROM pairs GROUP BY dir, word, next_word),
r AS (SELECT dir, word, next_word,
             row_number() OVER (PARTITION BY dir, word ORDER BY n DESC, next_word) AS k FROM c)
SELECT dir, word, next_word FROM r WHERE k = 1"""

TOP_NEXT_WORDS_SQL = f"""WITH {_FILE_LINES_SQL}, {_PAIRS_SQL},
c AS (SELECT word, next_word, count(*)::BIGINT AS n FROM pairs GROUP BY word, next_word),
r AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word)::INTEGER AS rank,
             next_word, n FROM c)
SELECT word, rank, next_word, n FROM r WHERE rank <= 10"""

IDENTITY_LINE_DUMP_SQL = f"""WITH {_FILE_LINES_SQL}
SELECT (CASE WHEN line_no = 1 THEN 0 ELSE bom + coalesce(sum(strlen(line) + coalesce(length(brks[line_no]), 0)) OVER (
            PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END)::BIGINT
         AS "offset",
       line
FROM lines"""

DIRECTORY_UNION_LINES_SQL = f"""WITH {_FILE_LINES_SQL}
SELECT path,
       (CASE WHEN line_no = 1 THEN 0 ELSE bom + coalesce(sum(strlen(line) + coalesce(length(brks[line_no]), 0)) OVER (
            PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END)::BIGINT
         AS "offset",
       line
FROM lines WHERE dir IN ('/corpus/plays', '/corpus/cuentos')"""

CORPUS_VOLUME_REPORT_SQL = f"""WITH {_FILE_LINES_SQL}, {_TOKENS_SQL}, {_PAIRS_SQL}
SELECT 'files' AS metric, count(*)::BIGINT AS n FROM text_files
UNION ALL SELECT 'bytes', coalesce(sum(strlen(body)), 0)::BIGINT FROM text_files
UNION ALL SELECT 'lines', count(*)::BIGINT FROM lines
UNION ALL SELECT 'tokens', count(*)::BIGINT FROM tokens
UNION ALL SELECT 'distinct_tokens', count(DISTINCT token)::BIGINT FROM tokens
UNION ALL SELECT 'pairs', count(*)::BIGINT FROM pairs
UNION ALL SELECT 'distinct_pairs', count(*)::BIGINT FROM (SELECT DISTINCT word, next_word FROM pairs)
UNION ALL SELECT 'words_with_successor', count(DISTINCT word)::BIGINT FROM pairs"""

FILE_FORMAT_REPORT_SQL = f"""WITH {_FILE_LINES_SQL},
k AS (SELECT file_id, body, arr,
             len(regexp_extract_all(body, '\\r\\n')) AS crlf,
             len(regexp_extract_all(body, '\\r')) - len(regexp_extract_all(body, '\\r\\n')) AS cr,
             len(regexp_extract_all(body, '\\n')) - len(regexp_extract_all(body, '\\r\\n')) AS lf
      FROM file_arr)
SELECT file_id, starts_with(body, chr(65279)) AS has_bom,
       CASE WHEN (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT = 0 THEN 'none'
            WHEN (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT > 1 THEN 'mixed'
            WHEN crlf > 0 THEN 'crlf' WHEN cr > 0 THEN 'cr' ELSE 'lf' END AS line_ends,
       (body <> '' AND (suffix(body, chr(10)) OR suffix(body, chr(13)))) AS ends_with_terminator,
       len(arr)::BIGINT AS lines, strlen(body)::BIGINT AS bytes
FROM k"""
