"""Find credentials in texts and tell them from harmless strings.

Findings are long runs of key characters with a digit or in an issuer's format, and
whatever is assigned to a name such as password or token.  Most findings are
numbers, identifiers or paths, so a random forest judges them by length,
character transitions, how much of them common words cover, and the path and
words beside them.  It learns from labelled findings.  Where no one has labelled
any, `format_labels` labels those whose format leaves no doubt, and the forest
carries that over to the rest.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.session import materialize

LEARNED_FINDINGS = 20_000  # bound on the labelled findings that the forest learns from
DICTIONARY_WORDS = 400  # bound on the words of the dictionary
REDACTED = "[SECRET]"

_NAMES = "token|secret|passwd|password|pwd|api.?key|access.?key|credential|bearer|auth"
_SECRET_NAMES = rf"(?i)({_NAMES})\W{{0,6}}$"
_ASSIGNED = r"[=:]\s{0,3}[\"'`]?$"
# A quoted value goes to its closing quote, another one to the next space.
_VALUE = r"""(?:(?<=")[^"\r\n]{6,}+(?=")|(?<=')[^'\r\n]{6,}+(?=')|(?<=`)[^`\r\n]{6,}+(?=`)|[^\s"'`]\S{4,}[^\s"'`,;)\]}])"""
_ASSIGNED_VALUE = rf"""(?<=[=:\s"'`])(?=\S)(?<=[=:]\s{{0,3}}["'`]?)(?<=(?i:{_NAMES})\W{{0,6}}){_VALUE}"""
_CANDIDATE = rf"{_ASSIGNED_VALUE}|(?<![A-Za-z0-9_+/\-])[A-Za-z0-9_+/\-]{{16,}}+={{0,2}}"
_PLAIN_NAMES = r"(?i)(sha\d*|md5|commit|checksum|digest|hash|uuid|isbn|order|invoice|phone|card|id)\W{0,6}$"
_ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16,17}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9\-]{20,}|(sk|rk)_live_[A-Za-z0-9]{20,})$"
_UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

FEATURES = (
    "length", "digits", "transitions", "case_changes", "distinct_share", "hex_only", "word_share",
    "in_path", "assigned", "secret_name", "plain_name", "issued",
)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, value, start, before and after of each finding in a text: its place, and the characters around it."""
    t = F.col(text)
    rows = docs.where(t.rlike(_CANDIDATE)).select("doc_id", F.regexp_extract_all(t, F.lit(_CANDIDATE), F.lit(0)).alias("values"), F.split(t, _CANDIDATE).alias("gaps"))
    # The text is gap, value, gap, value, ..., gap.
    lengths = F.zip_with("gaps", "values", lambda gap, value: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(value), F.lit(0)).alias("value")))
    begin = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        lengths, begin,
        lambda at, n: F.struct((at["next"] + n["gap"] + n["value"]).alias("next"), F.concat(at["starts"], F.array(at["next"] + n["gap"])).alias("starts")),
    )["starts"]

    def around(value: Column, i: Column) -> Column:
        earlier = F.when(i > 0, F.concat(F.get("gaps", i - 1), F.get("values", i - 1))).otherwise("")
        later = F.concat(F.get("gaps", i + 1), F.coalesce(F.get("values", i + 1), F.lit("")))
        return F.struct(
            value.alias("value"), F.get("starts", i).alias("start"),
            F.right(F.concat(earlier, F.get("gaps", i)), F.lit(40)).alias("before"), F.left(later, F.lit(16)).alias("after"),
        )

    found = rows.withColumn("starts", starts).select("doc_id", F.explode(F.transform("values", around)).alias("f")).select("doc_id", "f.*")
    assigned = F.col("before").rlike(_SECRET_NAMES) & F.col("before").rlike(_ASSIGNED)
    return found.where(F.col("value").rlike("[0-9]") | F.col("value").rlike(_ISSUED) | assigned)


def common_words(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three letters or more that the most texts use."""
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0)))).alias("word"))
    return [r["word"] for r in found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """The findings with one numeric column for each of FEATURES."""
    v, before, size = F.col("value"), F.col("before"), F.length("value")
    longest_first = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    flags = {
        "hex_only": v.rlike("^([0-9a-f]+|[0-9A-F]+)$") & v.rlike("[A-Fa-f]"),
        "in_path": before.rlike(r"(://\S*|[/\\.?&])$") | v.rlike("^/|/.*/"),
        "assigned": before.rlike(r"[=:]\s*[\"'`]?$"),
        "secret_name": before.rlike(_SECRET_NAMES),
        "plain_name": before.rlike(_PLAIN_NAMES),
        "issued": v.rlike(_ISSUED),
    }
    numbers = {
        "length": size,
        "digits": F.regexp_count(v, F.lit("[0-9]")) / size,
        "transitions": F.regexp_count(v, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")) / size,
        "case_changes": F.regexp_count(v, F.lit("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]")) / size,
        "distinct_share": F.size(F.array_distinct(F.split(v, ""))) / size,
        "word_share": 1 - F.length(F.regexp_replace(F.lower(v), longest_first, "")) / size,
        **{name: flag.cast("int") for name, flag in flags.items()},
    }
    return findings.withColumns({name: numbers[name].cast("double") for name in FEATURES})


def format_labels(findings: DataFrame) -> DataFrame:
    """Findings whose format leaves no doubt, with `label` 1 for a credential and 0 for none."""
    issued = F.col("value").rlike(_ISSUED) | ((F.col("secret_name") == 1) & (F.col("assigned") == 1) & (F.col("transitions") > 0.1))
    plain = (F.col("digits") == 1) | F.col("value").rlike(_UUID) | (F.col("word_share") > 0.6) | ((F.col("in_path") == 1) & (F.col("secret_name") == 0))
    label = F.when(issued, 1.0).when(plain, 0.0)
    return findings.withColumn("label", label).where("label is not null")


def learn_findings(labelled: DataFrame, limit: int = LEARNED_FINDINGS) -> PipelineModel | None:
    """A forest from findings with features and a label, about `limit` of each label at most; None if only one label occurs."""
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, limit / sizes[1.0])).otherwise(min(1.0, limit / sizes[0.0]))
    sample = labelled.where(F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < share * 1_000_000)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    return PipelineModel([vectors, forest.fit(vectors.transform(sample.select("label", *FEATURES)))])


def judge(findings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The findings with `probability` of being a credential; without a model, by their format alone."""
    if model is None:
        return findings.withColumn("probability", (F.col("value").rlike(_ISSUED) | (F.col("secret_name") == 1)).cast("double"))
    scored = model.transform(findings).withColumn("p", vector_to_array("probability")[1])
    return scored.select(*findings.columns, F.col("p").alias("probability"))


def scan_secrets(docs: DataFrame, text: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """Each distinct finding of a document with its first `start`, `probability` and `is_secret`.

    Every occurrence is judged by the text around it, and the likeliest one counts.

    labelled: findings with value, before and label (1 or 0), as found by
    `find_candidates`; without it, labels come from the findings' formats.  Null
    and empty texts have no findings; rows without a doc_id count as one document.
    """
    findings = materialize(with_features(find_candidates(docs, text), words := common_words(docs, text)))
    model = learn_findings(format_labels(findings) if labelled is None else with_features(labelled, words))
    values = judge(findings, model).groupBy("doc_id", "value").agg(F.min("start").alias("start"), F.max("probability").alias("probability"))
    return values.withColumn("is_secret", F.col("probability") >= 0.5)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with every credential in the text replaced by a mark; all rows and columns stay."""
    found = scan_secrets(docs, text).where("is_secret")
    own = found.groupBy(F.col("doc_id").alias("__doc")).agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias("__secrets"))
    joined = docs.join(own, docs["doc_id"].eqNullSafe(own["__doc"]), "left")
    clean = F.aggregate(F.coalesce("__secrets", F.array()), F.col(text), lambda t, s: F.replace(t, s["value"], F.lit(REDACTED)))
    return joined.withColumn(text, F.when(F.col("__secrets").isNull(), F.col(text)).otherwise(clean)).select(*docs.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """One row for each distinct finding of a document, with a digest in place of its value."""
    found = scan_secrets(docs)
    return found.select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret"
    )
