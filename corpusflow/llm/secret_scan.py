"""Secret scan: a random forest that tells credentials from other long strings.

Every run of 16 or more key-like characters with a digit among them is a finding, however many one
word holds, and so is any value of six or more characters that is assigned to a credential's name.  Most findings are harmless: numbers, addresses, file names, checksums in paths.  The forest judges each by its
length, its changes between letters, capitals and digits, how much of it is ordinary words, whether
it sits in a path, and the words around it.  Ordinary words are letter runs that also occur as words
of the corpus.

Findings are rare, so only they leave the scan; the corpus's words are looked up in the short list
of letter runs that findings contain.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.line_frequency import let, text_words
from corpusflow.session import materialize

PIECE = r"[A-Za-z0-9+/_\-]+=*|[^A-Za-z0-9+/_\-]+"
LONG_RUN = r"^(?=.*[0-9])[A-Za-z0-9+/_\-]{16,}=*$"
CREDENTIAL = r"(?i)(?:secret|token|passw|pwd|pass.?phrase|api.?key|access.?key|private.?key|credential)[A-Za-z0-9_\-]*[\"'`]?"
PLAIN = r"[^\"'`,;&<>(){}\[\]]{6,}"
ASSIGNED = rf"({CREDENTIAL}[=:][\"'`]?)({PLAIN})([\"'`]?)"
NAME_ENDS = rf"{CREDENTIAL} ?[=:]$"
HOLDS_RUN = r"(?=[A-Za-z0-9+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}"
NEAR = 4  # pieces of a word that count as a finding's surroundings
NAMES = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|private|credential|bearer|auth)"
PATHS = r"(?i)(://|/[^/]*/|\\|\.(com|org|net|html?|png|jpe?g|js|css|py|txt|pdf)\b|commit|sha1|sha256|md5|checksum|uuid|build|version)"
FEATURES = ["length", "changes", "digits", "capitals", "hex", "covered", "in_path", "named", "assigned", "quoted", "symbols"]
TRAINING_ROWS = 100_000
LEAST_PART = 4


def _findings(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Findings of ``texts`` with the words around them; ``keep`` columns are carried along."""

    def finding(place: Column, value: Column, before: Column, after: Column) -> Column:
        return F.struct(place.cast("long").alias("place"), value.alias("finding"), before.alias("before"), after.alias("after"))

    def found(words: Column) -> Column:
        near = lambda i, k: F.when(i + k >= 0, F.coalesce(F.get(words, i + k), F.lit(""))).otherwise("")

        def runs(w: Column, i: Column) -> Column:
            def spots(pieces: Column) -> Column:
                beside = lambda j, steps: F.concat(*[F.when(j + k >= 0, F.coalesce(F.get(pieces, j + k), F.lit(""))).otherwise("") for k in steps])
                before = lambda j: F.concat_ws(" ", F.when(j < NEAR, F.concat_ws(" ", near(i, -2), near(i, -1))), beside(j, range(-NEAR, 0)))
                after = lambda j: F.concat_ws(" ", beside(j, range(1, NEAR + 1)), F.when(j + NEAR >= F.size(pieces), near(i, 1)))
                return F.transform(pieces, lambda x, j: F.when((F.length(x) >= 16) & x.rlike(LONG_RUN), finding(i, x, before(j), after(j))))

            return let(F.regexp_extract_all(w, F.lit(PIECE), F.lit(0)), spots)

        def values(w: Column, i: Column) -> Column:
            group = lambda k: F.regexp_extract_all(w, F.lit(ASSIGNED), F.lit(k))
            inside = F.transform(F.arrays_zip(group(1).alias("name"), group(2).alias("value"), group(3).alias("end")), lambda v: finding(i, v["value"], v["name"], v["end"]))
            following = rf"^([\"'`]?)({PLAIN})([\"'`]?)"
            cut = lambda k: F.regexp_extract(near(i, 1), following, k)
            name = F.concat_ws(" ", near(i, -1), w)
            next_word = F.when(name.rlike(NAME_ENDS) & near(i, 1).rlike(following), finding(i + 1, cut(2), F.concat(name, F.lit(" "), cut(1)), cut(3)))
            return F.filter(F.concat(inside, F.array(next_word)), lambda v: ~v["finding"].rlike(HOLDS_RUN))

        none = F.array().cast("array<struct<place:bigint,finding:string,before:string,after:string>>")
        spots = F.transform(words, lambda w, i: F.concat(
            F.when((F.length(w) >= 16) & w.rlike("[0-9]"), runs(w, i)).otherwise(none),
            F.when(w.contains("=") | w.contains(":"), values(w, i)).otherwise(none)))
        return F.filter(F.flatten(F.filter(spots, lambda s: F.size(s) > 0)), lambda s: s.isNotNull())

    words = texts.select(*keep, text_words(F.col("text")).alias("words"))
    return words.select(*keep, F.explode(found(F.col("words"))).alias("f")).select(*keep, "f.*")


def _parts(finding: Column) -> Column:
    return F.regexp_extract_all(F.lower(finding), F.lit(rf"([a-z]{{{LEAST_PART},}})"), F.lit(1))


def ordinary_words(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Letter runs of the findings that are words of the corpus, as ``part``."""
    parts = materialize(findings.select(F.explode(_parts(F.col("finding"))).alias("part")).distinct(), "letter-runs")
    words = documents.select(F.explode(text_words(F.lower("text"))).alias("part"))
    return materialize(words.join(parts, "part", "left_semi").distinct(), "ordinary-words")


def _measured(findings: DataFrame, ordinary: DataFrame) -> DataFrame:
    text = F.col("finding")
    kinds = F.translate(text, "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 26 + "A" * 26)
    size = F.length("finding")
    share = lambda pattern: F.length(F.regexp_replace("finding", pattern, "")) / size
    flag = lambda condition: condition.cast("double")
    numbered = findings.withColumn("row", F.monotonically_increasing_id())
    numbered = materialize(numbered, "findings")
    parts = numbered.select("row", F.explode(_parts(text)).alias("part"))
    covered = parts.join(ordinary, "part").groupBy("row").agg(F.sum(F.length("part")).alias("known"))
    return numbered.join(covered, "row", "left").select(
        *findings.columns,
        size.cast("double").alias("length"),
        ((F.length(F.regexp_replace(kinds, r"(.)(?!\1)", "$1#")) - size) / size).alias("changes"),
        share("[^0-9]").alias("digits"),
        share("[^A-Z]").alias("capitals"),
        flag(text.rlike(r"(?i)^[0-9a-f]+$") & text.rlike("(?i)[a-f]")).alias("hex"),
        (F.coalesce("known", F.lit(0)) / size).alias("covered"),
        flag(F.concat_ws(" ", "before", "finding", "after").rlike(PATHS)).alias("in_path"),
        flag(F.col("before").rlike(NAMES)).alias("named"),
        flag(F.col("before").rlike(r"[=:]\W*$")).alias("assigned"),
        flag(F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).alias("quoted"),
        share("[0-9A-Za-z]").alias("symbols"),
    )


def train_forest(labelled: DataFrame, documents: DataFrame) -> PipelineModel:
    """Forest from ``labelled(text, secret)``, texts that each hold findings of one kind.

    At most TRAINING_ROWS texts are used; ``documents`` tells which letter runs are ordinary words.
    """
    rows = labelled.where("secret is not null").limit(TRAINING_ROWS)
    findings = materialize(_findings(rows, ["secret"]), "labelled-findings")
    measured = _measured(findings, ordinary_words(documents, findings)).withColumn("label", F.col("secret").cast("double"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, featureSubsetStrategy="sqrt", subsamplingRate=0.8, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(measured)


def scanned_secrets(documents: DataFrame, forest: PipelineModel) -> DataFrame:
    """All findings of ``documents(doc_id, text)`` with the forest's judgement.

    Returns ``doc_id``, ``place`` (number of the word in the text, from 0), ``n_chars`` and
    ``fingerprint`` (SHA-256) of the finding rather than the string itself, its ``probability`` of
    being a secret, and ``is_secret``.  Null and empty texts have no findings; repeated rows each
    report theirs.
    """
    findings = materialize(_findings(documents, ["doc_id"]), "findings")
    judged = forest.transform(_measured(findings, ordinary_words(documents, findings)))
    return judged.select(
        "doc_id", "place", F.col("length").cast("long").alias("n_chars"), F.sha2("finding", 256).alias("fingerprint"),
        F.get(vector_to_array("probability"), F.lit(1)).alias("probability"), (F.col("prediction") == 1).alias("is_secret"),
    )
