"""Finding secrets: assignments to names such as ``password``, access keys, hexadecimal keys and random strings.

The first three kinds are patterns. Random strings have none: two character
Markov models, one of random strings and one of ordinary identifiers, give each
long token the logarithm of how much likelier it is under the first. Both are
learnt from labelled samples by counting which character follows which.

Everything runs as built-in expressions of one projection over the documents.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, texts

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
#: Assigned values below this length are no secrets.
VALUE_LENGTH = 12
#: Tokens that the models judge.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: A token is reported when the models' log-likelihood ratio (in nats) is at least this, in all and per character.
EVIDENCE, EVIDENCE_PER_CHARACTER = 12.0, 0.4
KINDS = ("assign", "access", "hex", "random")
#: About so many documents, chosen by their hash, give the samples of ordinary words.
TRAINING_DOCUMENTS = 5_000

#: Identifiers as they occur in code, paths and settings, beside the words of the documents.
IDENTIFIERS = (
    "created_at updated_at user_name get_user_by_id set_default_value is_not_empty max_retry_count first_name "
    "last_modified_date connection_timeout_seconds number_of_partitions read_only_access default_page_size "
    "getElementById addEventListener createDataFrame HttpRequestHandler NullPointerException StringBuilder "
    "isAssignableFrom toLowerCase InternalServerError AbstractFactoryBean ThreadPoolExecutor parseInt readAllLines "
    "/usr/local/share/doc /home/user/projects/data /var/log/system /etc/ssl/certs /api/v1/users/list index/page/2 "
    "content-type application/json text/html accept-encoding cache-control max-age=3600 charset=utf-8 en-US "
    "src/main/java/com/example/service tests/unit/test_reader docs/getting-started README LICENSE CHANGELOG "
    "MAX_BUFFER_SIZE DEFAULT_LOG_LEVEL ENVIRONMENT_VARIABLE 2024-01-15 2023-12-31 10-20-30 1234567890 version-2 "
    "------------------------ ======================== ________________________ a+b=c and/or input/output"
).split()


def running_totals(numbers: Column) -> Column:
    """The sum of an array's values up to each; done in blocks, so that long arrays aren't copied for each value."""
    n = F.size(numbers)
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(n)).cast("int"))

    def within(block: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(block, none, lambda done, x: F.array_append(done, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x))

    starts = F.when(n > 0, F.sequence(F.lit(1), n, width)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: within(F.slice(numbers, start, width)))

    def join(done: Column, block: Column) -> Column:
        return F.struct(
            F.array_append(done["totals"], F.transform(block, lambda x: x + done["last"])).alias("totals"),
            (done["last"] + F.element_at(block, F.size(block))).alias("last"),
        )

    empty = F.struct(F.array().cast("array<array<int>>").alias("totals"), F.lit(0).alias("last"))
    return F.flatten(F.aggregate(blocks, empty, join)["totals"])


def located(text: Column, pattern: str, found: Column) -> Column:
    """The matches ``found`` of ``pattern`` in ``text`` as structs of ``start``, ``end`` (in characters) and ``match``."""
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    gaps = F.transform(F.split(text, pattern), F.length)
    ends = running_totals(F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: gap + F.length(match)))
    spans = F.zip_with(ends, found, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))
    return F.when(F.size(found) > 0, spans).otherwise(none)


def blanked(text: Column, pattern: str, found: Column) -> Column:
    """``text`` with the matches ``found`` of ``pattern`` replaced by as many spaces."""
    def piece(gap: Column, i: Column) -> Column:
        return F.concat(gap, F.repeat(F.lit(" "), F.coalesce(F.length(F.get(found, i)), F.lit(0))))

    return F.when(F.size(found) > 0, F.array_join(F.transform(F.split(text, pattern), piece), "")).otherwise(text)


def character_steps(samples: DataFrame) -> DataFrame:
    """How often a character follows another, ``step`` being 128 times the first code plus the second, by ``secret``."""
    distinct = samples.groupBy("secret", "text").agg(F.count("*").alias("n")).withColumn("codes", F.transform(F.split("text", ""), F.ascii))
    steps = F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes")), lambda a, b: a * 128 + b)
    exploded = distinct.where(F.size("codes") > 1).select("secret", "n", F.explode(steps).alias("step"))
    return exploded.where("step between 0 and 16383").groupBy("secret", "step").agg(F.sum("n").alias("n"))


def fit_ratios(samples: DataFrame) -> list[float]:
    """For each step from one ASCII character to another, the log of how much likelier it is in random strings.

    ``samples`` has ``text`` and ``secret`` (true for random strings). The
    result always has 128 times 128 values. A step gets half a count more in
    both models; without samples all ratios are 0.
    """
    counts = {True: [0.5] * 16384, False: [0.5] * 16384}
    for row in character_steps(samples.where("secret is not null and text is not null")).collect():  # 32,768 rows at most
        counts[row.secret][row.step] += row.n
    shares = {}
    for label, steps in counts.items():
        totals = [sum(steps[first * 128 : first * 128 + 128]) for first in range(128)]
        shares[label] = [n / totals[step // 128] for step, n in enumerate(steps)]
    return [round(log(a / b), 3) for a, b in zip(shares[True], shares[False])]


def labelled_samples(docs: DataFrame, wanted: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Samples of both kinds: the words of about ``wanted`` documents and ``IDENTIFIERS``, and digests as random strings.

    What the patterns find in a document is no ordinary word and is left out.
    """
    own = texts(docs)
    share = wanted / max(wanted, own.count())
    chosen = own.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGNMENT, " "), ACCESS_KEY, " "), HEX_KEY, " ")
    words = chosen.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{2,}"), F.lit(0))).alias("text"))
    known = docs.sparkSession.range(20).select(F.explode(F.lit(" ".join(IDENTIFIERS)).transform(lambda c: F.split(c, " "))).alias("text"))
    digests = docs.sparkSession.range(wanted).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 512))).alias("text"))
    # A line break may part the text of a digest, and its padding says nothing.
    random = digests.select(F.regexp_replace("text", r"[\r\n=]", "").alias("text"))
    return words.unionByName(known).withColumn("secret", F.lit(False)).unionByName(random.withColumn("secret", F.lit(True)))


def evidence(token: Column, ratios: Column) -> Column:
    """The log-likelihood ratio of a token's characters, each given the one before it."""
    codes = F.transform(F.split(token, ""), F.ascii)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))

    def step(done: Column, code: Column) -> Column:
        ratio = F.when(done["last"] >= 0, F.get(ratios, done["last"] * 128 + code)).otherwise(F.lit(0.0))
        return F.struct((done["sum"] + ratio).alias("sum"), code.alias("last"))

    return F.aggregate(codes, start, step, lambda done: done["sum"])


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, an array of ``start, rank, kind, end, match`` in order.

    ``start`` and ``end`` count characters. ``rank`` is the place of the kind in
    ``KINDS``. The patterns' matches may overlap; random strings are sought only
    outside of them. A null or empty text has none.
    """
    def matches(column: str, pattern: str) -> Column:
        return F.regexp_extract_all(column, F.lit(pattern), F.lit(0))

    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")
    rows = texts(docs, id_col, text_col).withColumns(
        {"assign": matches("text", ASSIGNMENT), "access": matches("text", ACCESS_KEY), "hex": matches("text", HEX_KEY)}
    )
    rows = rows.withColumn("rest", blanked(F.col("text"), ASSIGNMENT, F.col("assign")))
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_KEY)):
        rows = rows.withColumn("left", matches("rest", pattern)).withColumn("rest", blanked(F.col("rest"), pattern, F.col("left")))
    rows = rows.withColumn("random", matches("rest", TOKEN))

    def spans(kind: str, text: str, pattern: str, keep=None) -> Column:
        found = located(F.col(text), pattern, F.col(kind))
        found = F.filter(found, lambda m: keep(m["match"])) if keep else found
        return F.transform(found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), m["end"], m["match"]))

    def assigned(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= VALUE_LENGTH

    def unlikely(match: Column) -> Column:
        return evidence(match, table) >= F.greatest(F.lit(EVIDENCE), EVIDENCE_PER_CHARACTER * F.length(match))

    found = F.concat(
        spans("assign", "text", ASSIGNMENT, assigned), spans("access", "text", ACCESS_KEY), spans("hex", "text", HEX_KEY),
        spans("random", "rest", TOKEN, unlikely),
    )
    return rows.select("doc_id", F.sort_array(found).alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every stored document as counts by kind, all spans, and a digest of those that patterns found."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, fit_ratios(labelled_samples(docs)))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    by_pattern = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(text(by_pattern), 256).alias("base_sha256"), text(F.col("found")).alias("spans"), counts[3])
