"""Find secrets in text: by their known forms, and by how random they look.

Known forms are assignments to telling names, access key ids and long hex
strings. Beyond these, every long token of an encoding's alphabet is put through
a battery of randomness tests: whether all symbols are equally frequent
(chi-squared), whether high and low symbols alternate as often as by chance
(runs), and whether neighbours are independent (serial correlation). Words,
paths and identifiers fail at once; keys do not. Tokens of similar length are
judged together, so that at most a fixed share of those dismissed as ordinary
text are truly random (false-discovery control).

All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.session import cut_lineage

#: Kind: pattern, group that holds the secret, its least length. A match with a shorter secret is no finding.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_-]{24,}"
#: Encodings by the tokens they fit, in this order; case is ignored in hex.
ALPHABETS = {
    "^[0-9a-fA-F]+$": "0123456789abcdef",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Tokens are judged together from one of these lengths to before the next.
LENGTH_CLASSES = (24, 32, 48, 96)
#: At most this share of the tokens taken for ordinary text may be random.
FALSE_DISCOVERIES = 0.01


def _matches(kind: str, pattern: str, group: int) -> Column:
    """Array of the text's matches: their number, the characters since the match before, the match and its secret."""
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    whole, value = (F.regexp_extract_all("text", F.lit(pattern), F.lit(g)) for g in (0, group))
    return F.transform(
        F.arrays_zip(gaps, whole, value),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), m["0"].alias("gap"), m["1"].alias("match"), m["2"].alias("value")
        ),
    )


def find_patterns(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, kind, start, end, value) for matches of ``PATTERNS`` and candidates of kind ``RANDOM``.

    Matches of a kind do not overlap. ``start`` and ``end`` (exclusive) count
    characters. They follow from the lengths of the matches and of the text
    between them, summed along each document. Rows that agree in id and text
    are summed together, so the sums are divided by their number.
    """
    patterns = PATTERNS | {RANDOM: (CANDIDATE, 0, 24)}
    hit = docs.where(F.col("text").rlike("|".join(f"(?:{p})" for p, _, _ in patterns.values())))
    found = F.concat(*[_matches(kind, pattern, group) for kind, (pattern, group, _) in patterns.items()])
    so_far = Window.partitionBy("row_key", "kind").orderBy("i")
    length, rows = F.sum(F.col("gap") + F.length("match")).over(so_far), F.count_if(F.col("i") == 0).over(so_far)
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in patterns.items() for x in (kind, n)])
    return (
        hit.select("doc_id", tables.row_key().alias("row_key"), F.explode(found).alias("m"))
        .select("doc_id", "row_key", "m.*")
        .where("match is not null")
        .withColumn("end", (length / rows).cast("long"))
        .where(F.length("value") >= least[F.col("kind")])
        .select("doc_id", "row_key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "value")
    )


def _tail(z: Column) -> Column:
    """Chance that a normal variable exceeds z (logistic approximation, within 0.0002)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``chance``: how often a random token of the same encoding looks as uneven as ``value``.

    The worst of the three tests counts, times three for having had three tries.
    """
    letters = F.lit(ALPHABETS[""])
    for fits, alphabet in reversed([x for x in ALPHABETS.items() if x[0]]):
        letters = F.when(F.col("value").rlike(fits), F.lit(alphabet)).otherwise(letters)
    is_hex = F.length("letters") == 16
    plain = F.when(is_hex, F.lower("value")).otherwise(F.translate("value", "-_", "+/"))
    k, n = F.length("letters").cast("double"), F.size("codes").cast("double")
    squares = F.expr(
        "aggregate(array_distinct(codes), 0D, (s, c) -> s + power(size(filter(codes, x -> x = c)), 2))"
    )
    spread = 2 / (9 * (k - 1))
    uneven = (F.cbrt((squares * k / n - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread)
    neighbours = "zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (x, y) -> {})"
    total = lambda each: F.expr(f"aggregate({neighbours.format(each)}, 0D, (s, v) -> s + v)")
    middle = "(length(letters) + 1) / 2"
    turns = total(f"if((x < {middle}) <> (y < {middle}), 1D, 0D)")
    product = total(f"(x - {middle}) * (y - {middle})")
    runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(product) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return (
        tokens.withColumn("letters", letters)
        .withColumn("plain", plain)
        .withColumn("codes", F.expr("transform(split(plain, ''), c -> instr(letters, c))"))
        .withColumn("chance", F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial))))
        .drop("letters", "plain", "codes")
    )


def random_tokens(tokens: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """The rows of ``tokens`` whose ``value`` passes for random.

    Per class of length, the tokens with the smallest chances are dismissed as
    ordinary text, as many as keep the expected share of random ones among
    them below ``share`` (Benjamini-Hochberg). Chances are rounded up to powers
    of two, so the ranks follow from a few counts per class.
    """
    length_class = sum((F.length("value") >= n).cast("int") for n in LENGTH_CLASSES)
    judged = cut_lineage(
        randomness(tokens)
        .withColumn("class", length_class)
        .withColumn("halvings", F.floor(-F.log2("chance")).cast("int"))
        .drop("chance")
    )
    in_class = Window.partitionBy("class")
    cuts = (
        judged.groupBy("class", "halvings")
        .agg(F.count("*").alias("n"))
        .withColumn("least_likely", F.sum("n").over(in_class.orderBy(F.col("halvings").desc())))
        .withColumn("all", F.sum("n").over(in_class))
        .where(F.pow(F.lit(2.0), -F.col("halvings")) <= share * F.col("least_likely") / F.col("all"))
        .groupBy("class")
        .agg(F.min("halvings").alias("cut"))
    )
    return (
        judged.join(cuts, "class", "left")
        .where(F.col("cut").isNull() | (F.col("halvings") < F.col("cut")))
        .select(*tokens.columns)
    )


def row_secrets(docs: DataFrame) -> DataFrame:
    """``find_secrets`` with the ``row_key`` of every row."""
    found = cut_lineage(find_patterns(docs))
    kind = F.array_position(F.array(*map(F.lit, [*PATTERNS, RANDOM])), F.col("kind"))
    in_text = Window.partitionBy("row_key").orderBy("start", kind)
    known = F.col("kind") != RANDOM
    before = F.max(F.when(known, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    others = found.withColumn("clear", clear).where(~known & F.col("clear")).drop("clear")
    return found.where(known).unionAll(random_tokens(others)).drop("value")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end) of all secrets; random tokens count where no known form covers them.

    A null text has none. ``end`` is exclusive; both count characters. Ids may
    be null or repeated; every row has the secrets of its own text.
    """
    return row_secrets(docs).drop("row_key")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return count_secrets(tables.documents(spark, data_dir))


def count_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how many secrets of each kind it has, where, and a checksum of the places of known forms."""
    order = F.array_position(F.array(*map(F.lit, [*PATTERNS, RANDOM])), F.col("kind")).alias("order")
    place = F.concat_ws(":", "kind", "start", "end").alias("place")
    count = lambda kind: F.size(F.filter("all", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")
    per_text = (
        row_secrets(docs)
        .groupBy(F.col("row_key").alias("_key"))
        .agg(F.sort_array(F.collect_set(F.struct("start", order, "kind", place))).alias("all"))
        .select("_key", "all", *map(count, [*PATTERNS, RANDOM]))
    )
    joined = lambda places: F.coalesce(F.array_join(F.transform(places, lambda p: p["place"]), ","), F.lit(""))
    known = F.filter("all", lambda p: p["kind"] != RANDOM)
    rows = docs.select("doc_id", tables.row_key().alias("row_key"))
    return rows.join(per_text, F.col("row_key") == F.col("_key"), "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
        joined("all").alias("spans"),
        F.coalesce(f"n_{RANDOM}", F.lit(0)).alias(f"n_{RANDOM}"),
    )
