"""Personal data and credentials in texts, found with weak supervision.

Fixed formats (mail addresses, IP addresses, payment cards, phone numbers) are found by pattern. Credentials have no fixed
format: several weak labelers vote on candidate spans, expectation-maximisation estimates how far each labeler can be
trusted, and a span classifier trained on those soft labels decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents
from cellforge.session import stage_table

# Each match of these starts where the plain pattern's leftmost match starts; the look-behinds and possessive repeats only
# keep long runs of digits or letters from being tried again at every character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A value of at least twelve characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{12,}+(?![A-Za-z0-9+/_@-])"
KEY_NAMES = ("token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "access_key", "auth", "credential")
LIST_SPANS = 128
KINDS = ("email", "ip", "card", "phone", "secret")


def _spans(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left, as (start, end, found) in code points.

    Spans are gathered in lists of ``LIST_SPANS``, so that adding one never copies all that a long text had before.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    span = "struct<start:int,end:int,found:string>"
    empty, none = F.array().cast(f"array<{span}>"), F.array().cast(f"array<array<{span}>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["between"])
        end = start + F.char_length(item["found"])
        spans = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), item["found"].alias("found"))))
        return F.struct(end.alias("at"), spans.alias("spans"), state["full"].alias("full"))

    def next_list(state: Column, items: Column) -> Column:
        begun = F.struct(state["at"].alias("at"), empty.alias("spans"), F.concat(state["full"], F.array(state["spans"])).alias("full"))
        return F.aggregate(items, begun, step)

    pairs = F.filter(F.arrays_zip(found.alias("found"), between.alias("between")), lambda p: p["found"].isNotNull())
    cut = F.transform(F.array(pairs), lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(LIST_SPANS)), lambda at: F.slice(all_, at, LIST_SPANS)))[0]
    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"), none.alias("full"))
    gathered = F.aggregate(cut, begin, next_list, lambda s: F.flatten(F.concat(s["full"], F.array(s["spans"]))))
    return F.when(F.regexp_like(text, F.lit(pattern)), gathered).otherwise(empty)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.transform(F.split(F.reverse(_digits(found)), ""), lambda d: F.when(d == "", 0).otherwise(d.cast("int")))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_parts(found: Column) -> Column:
    """Whether all dotted numbers are at most 255."""
    return F.forall(F.split(found, r"\."), lambda part: F.regexp_like(part, F.lit("^0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$")))


def _candidates(text: Column) -> Column:
    """Possible credentials: (start, end, found, before), where before is the text right ahead of the value.

    A value without digits must have a key's name before it, or all long words would count.
    """
    possible = lambda s: F.regexp_like(s["found"], F.lit("[0-9]")) | F.regexp_like(s["before"], F.lit("(?:" + "|".join(KEY_NAMES) + ")[\"' ]{0,2}[=:][\"' ]{0,2}$"))
    return F.filter(F.transform(
        _spans(text, CANDIDATE),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
                           F.lower(F.substring(text, F.greatest(s["start"] - 24, F.lit(0)) + 1, F.least(s["start"], F.lit(24)))).alias("before")),
    ), possible)


def _votes() -> dict[str, Column]:
    """Weak labelers of a candidate: 1 for a credential, -1 against, 0 abstains."""
    named = F.regexp_like("before", F.lit(r"(?:" + "|".join(KEY_NAMES) + r")[^a-z0-9]{0,6}$"))
    assigned = F.regexp_like("before", F.lit("[=:] ?[\"']?$"))
    letters, digits = F.regexp_like("found", F.lit("[A-Za-z]")), F.regexp_count("found", F.lit("[0-9]"))
    mixed = letters & (digits >= 3) & (F.char_length("found") >= 20)
    return {
        "by_format": F.when(mixed, 1).when(~letters | (digits < 2), -1).otherwise(0),
        "by_name": F.when(named, 1).otherwise(-1),
        "by_context": F.when(assigned, 1).when(F.regexp_like("before", F.lit("[a-z,] $")), -1).otherwise(0),
    }


def _features() -> dict[str, Column]:
    """What the span classifier sees of a candidate, in a few steps each."""
    length = F.char_length("found")
    return {
        "length": F.least(F.floor(F.log2(length)), F.lit(9)),
        "digit_share": F.floor(F.regexp_count("found", F.lit("[0-9]")) * 4 / length),
        "cases": F.regexp_like("found", F.lit("[A-Z]")).cast("int") * 2 + F.regexp_like("found", F.lit("[a-z]")).cast("int"),
        "quoted": F.regexp_like("before", F.lit("[\"']$")).cast("int"),
        "assigned": F.regexp_like("before", F.lit("[=:] ?[\"']?$")).cast("int"),
        "named": F.regexp_like("before", F.lit("|".join(KEY_NAMES))).cast("int"),
    }


@dataclass
class LabelModel:
    """Share of credentials among candidates, and how often each labeler casts each vote for either class."""

    share: float
    rates: list[dict[int, tuple[float, float]]]

    def credential(self, votes: tuple[int, ...]) -> float:
        """Probability that a candidate with these votes is a credential."""
        yes, no = math.log(self.share), math.log(1 - self.share)
        for rate, vote in zip(self.rates, votes):
            yes, no = yes + math.log(rate[vote][0]), no + math.log(rate[vote][1])
        return 1 / (1 + math.exp(min(700, no - yes)))


def estimate_reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over how often each combination of votes occurs (at most 27 combinations)."""
    total = sum(n for _, n in patterns)
    width = len(patterns[0][0])
    belief = {votes: min(0.95, max(0.05, 0.5 + 0.45 * sum(votes) / width)) for votes, _ in patterns}
    model = LabelModel(0.5, [])
    for _ in range(rounds):
        yes = sum(n * belief[v] for v, n in patterns)
        rates = []
        for k in range(width):
            rate = {}
            for vote in (-1, 0, 1):
                cast = [(n * belief[v], n * (1 - belief[v])) for v, n in patterns if v[k] == vote]
                rate[vote] = ((sum(c[0] for c in cast) + 0.1) / (yes + 0.3), (sum(c[1] for c in cast) + 0.1) / (total - yes + 0.3))
            rates.append(rate)
        model = LabelModel((yes + 0.1) / (total + 0.2), rates)
        belief = {v: model.credential(v) for v, _ in patterns}
    return model


def _credentials(candidates: DataFrame) -> DataFrame:
    """Candidates that the trained span classifier takes for credentials: doc_id, start, end."""
    votes, features = _votes(), _features()
    seen = candidates.select("doc_id", "start", "end", *(v.alias(k) for k, v in votes.items()), *(v.cast("int").alias(k) for k, v in features.items()))
    counts = [(tuple(row[k] for k in votes), row["count"]) for row in seen.groupBy(*votes).count().collect()]
    if not counts:
        return seen.select("doc_id", "start", "end")
    model = estimate_reliabilities(counts)
    label = F.lit(0.0)
    for pattern, _ in counts:
        same = F.lit(True)
        for name, vote in zip(votes, pattern):
            same = same & (F.col(name) == vote)
        label = F.when(same, model.credential(pattern)).otherwise(label)
    weights = (
        seen.select(label.alias("p"), F.explode(F.map_from_arrays(F.array(*map(F.lit, features)), F.array(*features))).alias("feature", "value"))
        .groupBy("feature", "value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    )  # a few values for each of six features
    yes = sum(n * model.credential(v) for v, n in counts)
    no = sum(n for _, n in counts) - yes
    score = F.lit(math.log((yes + 0.5) / (no + 0.5)))
    for row in weights:
        weight = math.log((row["yes"] + 0.5) / (yes + 1)) - math.log((row["no"] + 0.5) / (no + 1))
        score = score + F.when(F.col(row["feature"]) == row["value"], weight).otherwise(0.0)
    return seen.where(score > 0).select("doc_id", "start", "end")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return a row per document: doc_id and, for each kind, its spans as sorted (start, end) in code points, end exclusive.

    email, ip, card and phone follow fixed patterns; a number with a part over 255, a wrong check digit or too few or many
    digits is no match. secret holds credentials found by weak supervision over the whole table, without those inside a
    fixed-format span. A null text counts as empty. Rows that repeat an id and text give equal rows. Rows without an id get
    the fixed kinds only. Other columns are not read; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    places = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    n_digits = lambda s: F.char_length(_digits(s["found"]))
    found = stage_table(docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        places(_spans(F.col("text"), EMAIL)).alias("email"),
        places(F.filter(_spans(F.col("text"), IP), lambda s: _small_parts(s["found"]))).alias("ip"),
        places(F.filter(_spans(F.col("text"), CARD), lambda s: _luhn(s["found"]))).alias("card"),
        places(F.filter(_spans(F.col("text"), PHONE), lambda s: n_digits(s).between(8, 15))).alias("phone"),
        _candidates(F.col("text")).alias("candidates"),
    ))
    fixed = F.concat("email", "ip", "card", "phone")
    free = F.filter("candidates", lambda c: ~F.exists(fixed, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    secrets = (
        _credentials(found.where("doc_id is not null").select("doc_id", F.explode(free).alias("c")).select("doc_id", "c.*"))
        .distinct().groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("secret"))
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.drop("candidates").join(secrets, "doc_id", "left").withColumn("secret", F.coalesce("secret", none))


def _written(kinds: tuple[str, ...]) -> Column:
    """Spans as comma-joined kind:start:end."""


    def texts(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(texts, kinds)), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the fixed-format spans, and all spans as text."""
    found = find_personal_data(documents(spark, base_dir))
    return found.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(KINDS[:4]), 256).alias("base_sha256"), _written(KINDS).alias("spans"),
    )
