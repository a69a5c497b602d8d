"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

E-mail and IP addresses, card and phone numbers are found by their form. They
seed a search for identifiers of unknown form: the words around them are
lexical patterns, a pattern earns trust by the share of its instances that are
known, and instances of trusted patterns become known in the next round.
Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, written

#: Each kind and its pattern, in the order in which they are listed. Possessive
#: quantifiers give the same matches without backtracking, and a look-behind
#: keeps a long run of letters from being tried at each of its characters.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may turn out to be an identifier: a run of such characters with a digit.
LEARNED = "id"
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9._%+@/-]))[A-Za-z._%+@/-]*+[0-9][A-Za-z0-9._%+@/-]*+"
#: Least characters and digits of a learned identifier.
MIN_LENGTH, MIN_DIGITS = 8, 2
#: Characters looked at on either side.
AROUND = 40
#: Known instances that a trusted pattern has, and their least share.
MIN_KNOWN, MIN_SHARE = 3, 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number of at most 19 digits is right."""
    backwards = F.split(F.reverse(digits), "")
    worth = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern counts."""
    n = F.length(_digits(value))
    small = F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255
    )
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", n.between(12, 19) & _passes_luhn(F.when(n <= 19, _digits(value))))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == LEARNED, (F.length(value) >= MIN_LENGTH) & (n >= MIN_DIGITS))
        .otherwise(True)
    )


def _id() -> Column:
    """A doc_id that joins: equal texts have equal finds, so a missing one can stand with those of document 0."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def _matches(docs: DataFrame) -> DataFrame:
    """doc_id, version, kind, start, end, value and the text on either side of every match."""
    quoted = lambda p: "'" + p.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = []
    for k, (kind, pattern) in enumerate([*KINDS.items(), (LEARNED, CANDIDATE)]):
        needed = {"email": "contains(text, '@')", "phone": "contains(text, '+')"}.get(kind, "has_digit")
        between, hits = f"split(text, {quoted(pattern)}, -1)", f"regexp_extract_all(text, {quoted(pattern)}, 0)"
        found.append(
            f"if({needed}, transform(arrays_zip({between}, {hits}), (x, i) -> struct({k} AS kind_no, i AS place, length(x.`0`) AS gap, x.`1` AS value, right(x.`0`, {AROUND}) AS left_text, left(x.`0`, {AROUND}) AS right_text)), array())"
        )
    rows = docs.select(_id().alias("doc_id"), F.xxhash64("text").alias("version"), "text", F.expr("text RLIKE '[0-9]'").alias("has_digit"))
    rows = rows.where("has_digit OR contains(text, '@')").select("doc_id", "version", F.explode(F.expr(f"concat({', '.join(found)})")).alias("m"))
    rows = written(rows.select("doc_id", "version", "m.*").distinct(), "matches")
    # Where a match starts follows from the lengths of all that stands before it.
    order = Window.partitionBy("doc_id", "version", "kind_no").orderBy("place")
    through = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    rows = rows.withColumn("end", through.cast("long")).withColumn("right_text", F.lead("right_text").over(order)).where("value IS NOT NULL")
    kind = F.element_at(F.array(*map(F.lit, [*KINDS, LEARNED])), F.col("kind_no") + 1)
    return (
        rows.withColumn("kind", kind)
        .where(_valid(F.col("kind"), F.col("value")))
        .select("doc_id", "version", "kind_no", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "left_text", "right_text")
    )


def _patterns(left: Column, right: Column) -> Column:
    """Lexical patterns of a match: the word before, the two words before, and the words on both sides."""
    left, right = F.lower(left), F.lower(right)
    one = F.regexp_extract(left, r"(\S{1,20}\s*)$", 1)
    two = F.regexp_extract(left, r"(\S{1,20}\s+\S{1,20}\s*)$", 1)
    after = F.regexp_extract(right, r"^(\s*\S{1,20})", 1)
    given = lambda tag, text, filled: F.when(filled != "", F.concat(F.lit(tag), text))
    return F.array_compact(F.array(given("1 ", one, one), given("2 ", two, two), given("3 ", F.concat(one, F.lit("_"), after), F.when(after != "", one).otherwise(""))))


def _known_instances(edges: DataFrame) -> DataFrame:
    """Instances of trusted patterns, from rows of (pattern, value, seed). Seeds are left out.

    What is found once stays known and may make further patterns trusted. The
    search ends with the first round that finds nothing new.
    """
    trusted, n = None, -1
    while True:
        known = edges if trusted is None else edges.join(trusted, "value", "left").withColumn("seed", F.greatest("seed", F.coalesce("found", F.lit(0))))
        good = (
            known.groupBy("pattern")
            .agg(F.sum("seed").alias("known"), F.count("*").alias("n"))
            .where((F.col("known") >= MIN_KNOWN) & (F.col("known") >= MIN_SHARE * F.col("n")))
            .select("pattern")
        )
        found = edges.where("seed = 0").join(good, "pattern", "left_semi").select("value", F.lit(1).alias("found"))
        trusted = written((found if trusted is None else found.union(trusted)).distinct(), "learned-identifiers")
        before, n = n, trusted.count()
        if n in (0, before):
            return trusted.select("value")


def private_spans(docs: DataFrame) -> DataFrame:
    """doc_id (0 for null), version (a hash of the text), kind_no, kind, start and end of all personal data.

    Positions count characters, the end exclusive. Learned identifiers have the
    kind `id` and never overlap the others.
    """
    rows = written(_matches(docs), "private-matches")
    fixed = rows.where(F.col("kind") != LEARNED)
    taken = fixed.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    free = ~F.exists(F.coalesce("taken", F.array()), lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    candidates = rows.where(F.col("kind") == LEARNED).join(taken, ["doc_id", "version"], "left").where(free).drop("taken")
    edge = lambda df, seed: df.select(F.explode(_patterns(F.col("left_text"), F.col("right_text"))).alias("pattern"), "value", F.lit(seed).alias("seed"))
    edges = written(edge(fixed, 1).union(edge(candidates, 0)).groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-instances")
    learned = candidates.join(_known_instances(edges), "value", "left_semi")
    columns = ["doc_id", "version", "kind_no", "kind", "start", "end"]
    return fixed.select(columns).union(learned.select(columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row: counts by kind, a digest of the spans found by form, and all spans.

    Spans read kind:start:end in the order of their start. A null or empty text
    has none. Repeated rows get the same result each, and extra columns of
    `docs` are ignored.
    """
    spans = private_spans(docs).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "kind_no", "end", "kind")).alias("all"))
    rows = docs.select(F.col("doc_id").cast("long").alias("own_id"), _id().alias("doc_id"), F.xxhash64("text").alias("version")).join(spans, ["doc_id", "version"], "left")
    found = F.coalesce(F.col("all"), F.expr("array()").cast("array<struct<start:bigint, kind_no:int, end:bigint, kind:string>>"))
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long")
    return rows.withColumn("all", found).select(
        F.col("own_id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.filter("all", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
        _listed(F.col("all")).alias("spans"),
        count(LEARNED).alias(f"n_{LEARNED}"),
    )


def masked(docs: DataFrame) -> DataFrame:
    """`docs` with `<kind>` in the place of all personal data in `text`, and all columns kept.

    Where two finds overlap, the first is replaced, and of the second what lies
    beyond it. Texts without personal data stay as they are.
    """
    spans = private_spans(docs).groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), _id().alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    text = F.expr("""
        aggregate(
            spans,
            struct(0L AS at, cast(array() AS array<string>) AS parts),
            (a, s) -> if(s.end <= a.at, a, struct(
                s.end AS at,
                concat(a.parts, array(substring(text, int(a.at + 1), int(greatest(s.start - a.at, 0))), concat('<', s.kind, '>'))) AS parts
            )),
            a -> concat(array_join(a.parts, ''), substring(text, int(a.at + 1)))
        )""")
    changed = F.when(F.col("spans").isNull(), F.col("text")).otherwise(text)
    return rows.join(spans, ["doc_id", "version"], "left").select(F.col("row").withField("text", changed).alias("row")).select("row.*")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the `documents` table."""
    return personal_data(documents(spark, folder))
