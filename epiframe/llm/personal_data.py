"""Personal data in documents: fixed formats, and further spans that a classifier recognises.

Regular expressions find candidates.  Four labelers vote on each: its form, lists of names and
hosts, the words around it, and other candidates near by.  Nobody says which votes are right, so
expectation-maximisation estimates how reliable each labeler is, and from that how probable each
candidate is.  These probabilities train a naive Bayes classifier over the words and shapes of all
candidates, which then decides about the spans that have no fixed format or fail its checks.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

GIVEN_NAMES = """Anna Anne Antonio Barbara Carlos Carmen Charles Christine Daniel David Elena Elizabeth Emily Emma
    Francisco Friedrich Georg Hannah Hans Heinrich Helga Isabel James Javier Jean Jennifer Jessica Johann John Jorge José Juan
    Julia Jürgen Karl Katharina Klaus Laura Linda Louis Luis Manuel Margaret Maria María Marie Mary Michael Michel Miguel Monika
    Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Señor Señora Monsieur Madame".split()
_NAME = rf"(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(TITLES)})\.?\x20|(?:{'|'.join(GIVEN_NAMES)})\x20)\p{{Lu}}\p{{Ll}}+(?:[\x20-]\p{{Lu}}\p{{Ll}}+)?"

# Formats that count whenever their check holds.  Possessive quantifiers and the look-behinds keep the search linear.
# Shorter numbers than 12 digits are no card, so the pattern leaves them out at once.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Spans that only the classifier can accept.
FURTHER = {
    "local_phone": r"(?<![0-9+]|[0-9][\x20.()-]|[0-9][\x20.()-]{2})\(?[0-9]{3}\)?[\x20./-]\x20?[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
    "hidden_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "name": _NAME,
}
KINDS = [*FORMATS, *FURTHER]
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Hosts and addresses that belong to nobody, and hosts at which people have their mail.
RESERVED = r"(?i)@(?:.*\.)?(?:example|test|invalid|localhost)(?:\.[a-z]+)?$|^(?:0|10|127|192\.168|192\.0\.2|198\.51\.100|203\.0\.113)\.|555-?01[0-9]{2}$"
MAIL_HOSTS = r"(?i)@(?:gmail|googlemail|yahoo|hotmail|outlook|icloud|gmx|web|orange|free|proton)\.[a-z.]+$"
PERSONAL_WORDS = (r"(?i)\b(?:e-?mail|contact|phone|call|tel|mobile|fax|card|name|born|address|telefon|anruf|kontakt|handy|karte|geboren|"
                  r"correo|teléfono|llame|tarjeta|nombre|courriel|téléphone|appelez|carte|nom)\b")
TECHNICAL_WORDS = (r"(?i)\b(?:version|release|build|port|isbn|issn|doi|order|invoice|sha|serial|section|chapter|table|"
                   r"bestellnummer|rechnung|kapitel|pedido|factura|capítulo|commande|facture|chapitre)\b")

MARK, CONTEXT, NEAR = "\x01", 40, 60
VOTES = ["form", "listed", "cue", "company"]
ROUNDS = 12
BUCKETS = 2048


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut around all matches: text before, match, text between, match, and so on; one piece without a match."""
    return F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)


def _matches(kind: str) -> Column:
    """One entry per match in the column of pieces named ``kind``."""
    def entry(i: Column) -> Column:
        before, value, after = (F.get(F.col(kind), i + k) for k in (-1, 0, 1))
        return F.struct(F.lit(kind).alias("kind"), i.alias("place"), F.length(before).alias("gap"), F.length(value).alias("length"),
                        value.alias("value"), F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))

    return F.transform(F.expr(f"if(size({kind}) > 1, sequence(1, size({kind}) - 1, 2), array())").cast("array<int>"), entry)


def luhn_valid(digits: Column) -> Column:
    """Whether the last digit of a card number is the check digit of the others."""
    def add(total: Column, i: Column) -> Column:
        weighted = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.floor(weighted / 10).cast("int") + weighted % 10

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid() -> Column:
    """Whether a candidate has a fixed format and passes its check."""
    value, kind = F.col("value"), F.col("kind")
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
            .when(kind == "card", F.when(count <= 19, luhn_valid(digits)).otherwise(False))
            .when(kind == "phone", count.between(9, 15)).otherwise(False))


def _votes() -> dict[str, Column]:
    """1 for personal data, 0 against it, null for no opinion."""
    value, kind = F.col("value"), F.col("kind")
    around = F.concat_ws(" ", "before", "after")
    plain = (F.when(kind == "email", value.rlike(r"\.[A-Za-z]{2,}$"))
             .when(kind == "local_phone", value.rlike(r"^\(?[2-9][0-9]{2}\)?[^0-9]*[2-9]"))
             .when(kind.isin("ip", "card", "phone"), F.col("base")))
    uniform = value.rlike(r"([0-9])(?:[^0-9]?\1){6}|1234567")
    listed = (F.when(value.rlike(RESERVED), 0).when(value.rlike(MAIL_HOSTS), 1)
              .when((kind == "name") & value.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)})\b|\x20(?:{'|'.join(GIVEN_NAMES)})\b"), 1))
    return {"form": F.when(uniform, 0).otherwise(plain.cast("int")), "listed": listed,
            "cue": F.when(around.rlike(TECHNICAL_WORDS), 0).when(F.col("before").rlike(PERSONAL_WORDS), 1),
            "company": F.when(F.col("apart") <= NEAR, 1)}


def find_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` (``doc_id``, ``text``) with a row number, and all candidates with position, context and votes."""
    text = F.translate(F.coalesce("text", F.lit("")), MARK, "\x02")
    pieces = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         *(_pieces(text, p).alias(kind) for kind, p in (FORMATS | FURTHER).items()))
    scanned = stored(pieces.select("row", "doc_id", F.concat(*map(_matches, KINDS)).alias("matches")), "personal-data")
    by_kind = Window.partitionBy("row", "kind").orderBy("place")
    by_place = Window.partitionBy("row").orderBy("start", "kind")
    placed = (scanned.filter("size(matches) > 0").select("row", F.inline("matches")).repartition("row")
              .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(by_kind))
              .withColumn("start", F.col("end") - F.col("length")).withColumn("base", _valid())
              .withColumn("apart", F.least(F.lead("start").over(by_place) - F.col("end"), F.col("start") - F.lag("end").over(by_place))))
    return scanned.select("row", "doc_id"), stored(
        placed.select("row", "kind", "start", "end", "base", "value", "before", "after", *(v.alias(n) for n, v in _votes().items())),
        "personal-data-candidates")


def _log_odds(chances: dict) -> Column:
    """Log odds that a row of votes stands for personal data, given how often each kind and vote does and doesn't."""
    total = functools.reduce(lambda rest, kind: F.when(F.col("kind") == kind, chances[kind]).otherwise(rest), KINDS, F.lit(0.0))
    for name in VOTES:
        total += (F.when(F.col(name) == 1, chances[name, 1]).when(F.col(name) == 0, chances[name, 0]).otherwise(chances[name, None]))
    return total


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def estimate_reliability(candidates: DataFrame, rounds: int = ROUNDS) -> dict:
    """What each vote, and each kind of candidate, adds to the log odds, by expectation-maximisation.

    Only the counts of the different rows of votes are read, at most 81 for each kind.  At first a vote is taken to be
    right four times in five; later it can lose its weight, but never counts for the opposite.
    """
    patterns = stored(candidates.groupBy("kind", *VOTES).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    outcomes = [(name, vote) for name in VOTES for vote in (1, 0, None)]
    chances = {kind: 0.0 for kind in KINDS} | {(name, vote): 0.0 if vote is None else math.log(4) * (2 * vote - 1) for name, vote in outcomes}
    groups = {kind: F.col("kind") == kind for kind in KINDS} | {
        (name, vote): F.col(name).isNull() if vote is None else F.col(name) == vote for name, vote in outcomes}
    for _ in range(rounds):
        yes = F.col("n") * F.col("p")
        sums = patterns.withColumn("p", _probability(_log_odds(chances))).agg(
            F.array(*(F.coalesce(F.sum(F.when(rows, yes)), F.lit(0.0)) for rows in groups.values())),
            F.array(*(F.coalesce(F.sum(F.when(rows, F.col("n") - yes)), F.lit(0.0)) for rows in groups.values()))).first()
        found = {key: (a, b) for key, a, b in zip(groups, *sums)}
        for kind in KINDS:
            chances[kind] = math.log((found[kind][0] + 1) / (found[kind][1] + 1))
        for name in VOTES:
            totals = [sum(found[name, vote][side] for vote in (1, 0, None)) for side in (0, 1)]
            for vote in (1, 0, None):
                a, b = found[name, vote]
                odds = math.log((a + 1) / (totals[0] + 3) * (totals[1] + 3) / (b + 1))
                chances[name, vote] = odds if vote is None else max(odds, 0.0) if vote else min(odds, 0.0)
    return chances


def _features() -> Column:
    """Buckets for the shape of a candidate, the words next to it, and its votes, each together with its kind."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.left("value", F.lit(CONTEXT)), r"\p{Lu}", "A"), r"\p{Ll}+", "a"), "[0-9]", "9")
    word = [F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1)), F.lower(F.regexp_extract("after", r"^[^\p{L}]*(\p{L}+)", 1))]
    votes = [F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in VOTES]
    return F.array(*(F.pmod(F.xxhash64("kind", F.lit(i), part), F.lit(BUCKETS)).cast("int") for i, part in enumerate([shape, *word, *votes])))


def train_classifier(candidates: DataFrame, chances: dict) -> Column:
    """Probability of a candidate by naive Bayes, learned from the probabilities that the votes give to all candidates.

    The model is one number for each of the ``BUCKETS`` features.
    """
    weighted = candidates.select(_probability(_log_odds(chances)).alias("p"), F.explode(_features()).alias("feature"))
    counts = weighted.groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    totals = [sum(r["yes"] for r in counts) + 1, sum(r["no"] for r in counts) + 1]
    weights = [0.0] * BUCKETS
    for r in counts:
        weights[r["feature"]] = math.log((r["yes"] + 0.5) / totals[0] * totals[1] / (r["no"] + 0.5))
    known = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    # Every candidate has as many features, so their totals give the prior.
    evidence = functools.reduce(operator.add, (F.get(known, F.get(_features(), F.lit(i))) for i in range(3 + len(VOTES))))
    return _probability(evidence + math.log(totals[0] / totals[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.9) -> DataFrame:
    """Personal data in every whole text.

    ``found`` lists the spans in order of position: ``start`` and ``end`` (characters, end exclusive),
    ``kind``, ``base`` (has a fixed format and passes its check) and ``probability``.  Other spans count from a
    probability of ``least`` on; those of a fixed format that fail the check have ``likely_`` before their kind.

    Every row of ``docs`` gives one row (``doc_id``, ``found``), repeated rows and null ids too.  Null and
    empty texts have no spans.
    """
    rows, candidates = find_candidates(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    probability = train_classifier(candidates, estimate_reliability(candidates))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    kind = F.when(F.col("base") | F.col("kind").isin(*FURTHER), F.col("kind")).otherwise(F.concat(F.lit("likely_"), "kind"))
    entry = F.struct("start", rank.alias("rank"), "end", kind.alias("kind"), "base", "probability")
    found = (candidates.withColumn("probability", probability).filter(F.col("base") | (F.col("probability") >= least))
             .groupBy("row").agg(F.array_sort(F.collect_list(entry)).alias("found")))
    return rows.join(found, "row", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))
