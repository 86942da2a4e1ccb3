"""Secret scans: find key-like runs and let a random forest judge them.

A secret scanner that reports every long random-looking word reports mostly
identifiers, checksums and numbers.  A forest trained on labelled findings
removes those false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

#: Forms that only their issuers' keys have.
ISSUED_FORMS = r"(?:AKIA[0-9A-Z]{16}|ghp_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"
ISSUED = f"^{ISSUED_FORMS}$"

#: An issued key, also as a part of a path, or else a long run of key
#: characters with a digit in it, up to such a part.
WHOLE_ISSUED = rf"{ISSUED_FORMS}(?![A-Za-z0-9+_-])"
KEY = (
    rf"(?<![A-Za-z0-9+_-]){WHOLE_ISSUED}"
    rf"|(?:(?<![A-Za-z0-9+/_-])|\G(?=/))(?=(?:(?!/{WHOLE_ISSUED})[A-Za-z+/_-])*+[0-9])"
    rf"(?:(?!/{WHOLE_ISSUED})[A-Za-z0-9+/_-]){{16,}}+"
)

#: Forms of other things: plain numbers, dates, UUIDs.
HARMLESS = r"^([0-9-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"

#: The parts of a name: ``backupConfig_v2-final`` has backup, Config and final.
NAME_PARTS = "[A-Z]?[a-z]{2,}|[A-Z]{3,}"

#: Words of names and placeholders, for scans that are given no dictionary.
COMMON_WORDS = (
    "account admin article backup branch build change client config copy data default demo document dummy "
    "example file final group image index item license list local master model name number order page part "
    "placeholder project public record release report sample section server service session source system "
    "table test text update user version your"
).split()

ASSIGNED = r"(?i)(secret|token|password|passwd|pwd|credential|auth|bearer|private|api.?key|access.?key)"
COUNTED = r"(?i)(commit|sha|md5|hash|checksum|uuid|guid|revision|isbn|serial|order|card|invoice)"
TRIAL_PATH = r"(?i)(test|example|sample|doc|demo|fixture)"

FEATURES = ["length", "transitions", "covered", "digits", "slashes", "trial_path", "assigned", "counted"]


def find_keys(docs: DataFrame, path: str) -> DataFrame:
    """One row per key-like run: ``doc_id, path, word, part, secret, before, after``.

    ``path`` names the column that tells where a document comes from.
    ``word`` counts words from 0 and ``part`` the key-like runs in a word, of
    which compact JSON, URLs and assignments have several.  What stands
    between two runs, and the first of them, tells about the second one.
    """
    words = docs.filter(F.col("text").rlike(KEY)).select(
        "doc_id", F.col(path).cast("string").alias("path"), F.split("text", r"\s+").alias("words")
    )
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(KEY))
    found = F.transform(
        at,
        lambda i: F.struct(
            i.cast("long").alias("word"),
            F.get("words", i).alias("whole"),
            F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"),
            F.get("words", i + 1).alias("after"),
        ),
    )
    cut = words.select("doc_id", "path", F.inline(found)).withColumns(
        {"runs": F.regexp_extract_all("whole", F.lit(KEY), F.lit(0)), "between": F.split("whole", KEY, -1)}
    )
    part = F.transform(
        "runs",
        lambda run, i: F.struct(
            i.cast("long").alias("part"),
            run.alias("secret"),
            F.concat_ws(
                " ", F.when(i == 0, F.col("before")).otherwise(F.get("runs", i - 1)), F.get("between", i)
            ).alias("before"),
            F.when(i == F.size("runs") - 1, F.concat_ws(" ", F.get("between", i + 1), "after")).alias("after"),
        ),
    )
    return cut.select("doc_id", "path", "word", F.inline(part))


def with_features(found: DataFrame, dictionary: Sequence[str] = COMMON_WORDS) -> DataFrame:
    """Add what the forest judges a finding by.

    ``covered`` is the share of a finding's characters in words of ``dictionary``
    (lower case), which every task holds as a set.
    """
    secret, size = F.col("secret"), F.length("secret").cast("double")
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    parts = F.transform(F.regexp_extract_all("secret", F.lit(NAME_PARTS), F.lit(0)), F.lower)
    unknown = StopWordsRemover(
        inputCol="parts", outputCol="unknown", stopWords=list(dictionary), caseSensitive=True, locale="en_US"
    )
    beside = F.concat_ws(" ", "before", "after")
    values = {
        "length": size,
        "transitions": F.regexp_count(secret, F.lit(changes)) / size,
        "covered": (F.length(F.array_join("parts", "")) - F.length(F.array_join("unknown", ""))) / size,
        "digits": F.regexp_count(secret, F.lit("[0-9]")) / size,
        "slashes": F.regexp_count(secret, F.lit("/")).cast("double"),
        "trial_path": F.coalesce(F.col("path").rlike(TRIAL_PATH), F.lit(False)).cast("double"),
        "assigned": beside.rlike(ASSIGNED).cast("double"),
        "counted": beside.rlike(COUNTED).cast("double"),
    }
    return unknown.transform(found.withColumn("parts", parts)).withColumns(values).drop("parts", "unknown")


def known_label(secret: Column, assigned: Column) -> Column:
    """1 for keys of a known issuer or random values given to a secret's name,
    0 for plain numbers and UUIDs, null where form doesn't tell."""
    return (
        F.when(secret.rlike(ISSUED), 1.0)
        .when(secret.rlike(HARMLESS), 0.0)
        .when((assigned == 1) & secret.rlike("^[0-9a-f]{16,}$"), 1.0)
    )


def draw() -> Column:
    """A finding's number below 2**30, by which samples are drawn."""
    return F.pmod(F.xxhash64("secret", "before", "doc_id", "word", "part"), F.lit(1 << 30))


def scan_secrets(
    docs: DataFrame,
    path: str = "source",
    labelled: DataFrame | None = None,
    training_rows: int = 50_000,
    dictionary: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Key-like runs of all documents with the forest's judgement.

    ``labelled`` has findings as ``find_keys`` gives them and a ``label`` of 0
    or 1; by default those findings serve whose form settles the question.
    The forest learns from up to about ``training_rows`` of each label, chosen
    by hash, so rare secrets stay among many numbers.  ``dictionary`` has the
    lower-case words that names are made of.

    Returns ``doc_id, word, part, masked`` (four characters and the length),
    ``secret_sha256, label, score`` and ``is_secret``.  Where all labels agree
    there is nothing to learn: findings score what their form says, and 1 if it
    doesn't tell.  Null and empty texts have no findings, an empty table gives
    none, repeated rows repeat theirs, and very long texts are searched whole.
    """
    found = with_features(find_keys(docs, path), dictionary).select(
        "doc_id",
        "word",
        "part",
        F.concat(F.substring("secret", 1, 4), F.lit("... "), F.length("secret")).alias("masked"),
        F.sha2("secret", 256).alias("secret_sha256"),
        known_label(F.col("secret"), F.col("assigned")).alias("label"),
        draw().alias("draw"),
        *FEATURES,
    )
    # Kept without the secrets themselves, so texts are searched once.
    found = stored(found, "findings")
    known = found
    if labelled is not None:
        known = with_features(labelled, dictionary).withColumn("draw", draw())
    known = known.filter("label is not null")
    seen = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if len(seen) < 2:
        judged = found.withColumn("score", F.coalesce("label", F.lit(1.0)))
    else:
        share = F.when(F.col("label") == 1, training_rows / seen[1]).otherwise(training_rows / seen[0])
        drawn = F.col("draw") < share * (1 << 30)
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=11)
        model = forest.fit(vector.transform(known.filter(drawn)).select("features", "label"))
        judged = model.transform(vector.transform(found)).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return judged.select(
        "doc_id",
        "word",
        "part",
        "masked",
        "secret_sha256",
        F.col("label").cast("int").alias("label"),
        "score",
        (F.col("score") >= 0.5).alias("is_secret"),
    )
