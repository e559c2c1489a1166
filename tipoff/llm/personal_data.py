"""Personal data in texts, found by patterns and by labelers that vote.

Addresses, network addresses, card and phone numbers have exact patterns and checks. Credentials have none, so weak
labelers vote on every long run of letters and digits, and on whatever follows a word like "password" and a separator: its
form, a gazetteer of words that stand before credentials, and the characters between. Expectation-maximisation over the votes estimates how reliable each labeler is. A logistic
span classifier, trained on the resulting probabilities, takes the votes and the span's own looks. Votes and looks have few
combinations, so only their counts reach the driver; everything else is SQL functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.logistic import fit_logistic, probability
from tipoff.session import checkpointed

#: Kinds with an exact pattern, in the order in which they are listed, and a cheap test that a text may have one.
#: Possessive repeats and looking back keep the search linear in texts of any length; the matches are those of
#: the plain patterns: leftmost, longest, without overlap.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: t.contains("@")),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda t: t.rlike(r"[0-9]\.[0-9]")),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", lambda t: t.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]")),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: t.contains("+")),
}
#: Candidates for credentials that nothing announces: 12 or more letters, digits and _, with a digit and a letter.
SECRET = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9]*+[A-Za-z_])[A-Za-z0-9_]{12,}+"
#: Words after which even a plain word is a credential, in English, German, French and Spanish.
BEFORE_WORDS = ("password", "passwd", "pwd", "passwort", "kennwort", "mot de passe", "contraseña")
#: Words that stand before credentials; "key: patience" has none.
GAZETTEER = (*BEFORE_WORDS, "token", "secret", "key", "auth", "bearer", "credential", "login", "pin", "schlüssel", "jeton", "clé", "clave")
#: A word of the gazetteer with a separator, and the candidate after it: all up to white space or a quote, of any length, without
#: the punctuation that ends it or that begins another name and value.
_NAMED = rf"(?<![A-Za-z])(?i:api|access|user|my)?(?iu:{'|'.join(GAZETTEER)})[\s\"']{{0,4}}[=:]"
_STOP = r"&,;.:?)\]}"
AFTER_NAME = (
    rf"(?<=[=:\s\"'])(?<={_NAMED}[\s\"']{{0,4}})"
    rf"(?:[^\s\"'<>{_STOP}]|[{_STOP}](?![{_STOP}]{{0,8}}+(?:[\s\"'<>]|\z)|[A-Za-z0-9_-]{{1,64}}+[=:]))++"
)
#: Characters before a candidate that labelers read.
CONTEXT = 24
#: Candidates that each of the two certain vote patterns counts for.
KNOWN_WEIGHT = 10
KINDS = [*PATTERNS, "secret"]

_VOTES = ["form", "gazetteer", "context"]
_LOOKS = ["long", "mixed"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)
    # Every second digit from the right counts double, with the digits of the product added up.
    values = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))),
        lambda i: F.when(i % 2 == 1, F.substring(backwards, i, F.lit(1)).try_cast("int")).otherwise(
            (F.substring(backwards, i, F.lit(1)).try_cast("int") * 2) % 10 + F.floor(F.substring(backwards, i, F.lit(1)).try_cast("int") / 5).cast("int")
        ),
    )
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a pattern is what the pattern looks for."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    digits = _digits(value)
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches_of(kind: str, pattern: str) -> Column:
    """Each match in order: its kind, the length of the text since the last one, and that text's end."""
    text = F.col("text")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    listed = F.transform(
        F.filter(pairs, lambda x: x["value"].isNotNull()),
        lambda x: F.struct(F.lit(kind).alias("kind"), F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"), x["value"].alias("value")),
    )
    return listed


def _matches(docs: DataFrame) -> DataFrame:
    """(row_id, doc_id, found): the lists of matches of those kinds that a text has."""
    none = F.expr("CAST(array() AS ARRAY<STRUCT<kind: STRING, gap: INT, before: STRING, value: STRING>>)")
    every = [F.when(may_have(F.col("text")), _matches_of(kind, pattern)).otherwise(none) for kind, (pattern, may_have) in PATTERNS.items()]
    named = F.when(F.col("text").rlike(_NAMED), _matches_of("secret", f"{AFTER_NAME}|{SECRET}"))
    every.append(named.when(F.col("text").rlike("[0-9]"), _matches_of("secret", SECRET)).otherwise(none))
    return docs.select("row_id", "doc_id", F.filter(F.array(*every), lambda x: F.size(x) > 0).alias("found"))


def _spans(matches: DataFrame) -> DataFrame:
    """(row_id, kind, start, end, before, value) in characters of the text."""
    listed = matches.select("row_id", F.explode("found").alias("of_kind")).select("row_id", F.posexplode("of_kind").alias("n", "x")).select("row_id", "n", "x.*")
    so_far = Window.partitionBy("row_id", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return listed.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("gap", "n")


def _votes(candidates: DataFrame) -> DataFrame:
    """Each labeler's vote, and the looks that the span classifier reads besides."""
    value, before = F.col("value"), F.lower("before")
    return candidates.withColumns(
        {
            "form": value.rlike("^(?:[0-9a-f]{16,}|[A-Z0-9]{16,}|[A-Za-z]{2,4}_[A-Za-z0-9]{16,})$").cast("int"),
            "gazetteer": (
                before.rlike(f"(?:{'|'.join(GAZETTEER)})[^a-z]*$") & (before.rlike(f"(?:{'|'.join(BEFORE_WORDS)})[^a-z]*$") | value.rlike("[^A-Za-z'-]|[a-z][A-Z]"))
            ).cast("int"),
            "context": before.rlike("[=:]\\s*[\"']?$").cast("int"),
            "long": (F.length(value) >= 16).cast("int"),
            "mixed": (F.length(_digits(value)) * 5 >= F.length(value)).cast("int"),
        }
    )


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(probability of a true span for each vote pattern, P(vote | false), P(vote | true) of each labeler).

    The votes' majority starts the expectation-maximisation. Labelers are taken as independent given the truth.
    """
    truth = (votes.mean(axis=1) > 0.5) * 0.8 + 0.1
    for _ in range(rounds):
        rates = []
        for share in (1 - truth, truth):
            weight = counts * share
            rates.append((weight @ votes + 1) / (weight.sum() + 2))
        prior = np.clip((counts @ truth + 1) / (counts.sum() + 2), 0.01, 0.99)
        logs = [np.log(r) * votes + np.log(1 - r) * (1 - votes) for r in rates]
        odds = np.log(prior / (1 - prior)) + logs[1].sum(axis=1) - logs[0].sum(axis=1)
        truth = 1 / (1 + np.exp(-odds))
    return truth, np.array(rates)


def _classified(voted: DataFrame) -> DataFrame:
    """Credential candidates that the span classifier accepts."""
    columns = _VOTES + _LOOKS
    seen = voted.groupBy(*columns).count().orderBy(*columns).collect()  # 32 rows at most
    if not seen:
        return voted
    table = np.array([[r[c] for c in columns] for r in seen], float)
    counts = np.array([r["count"] for r in seen], float)
    # Where candidates are few or of one sort, these tell what votes mean: without any it is no credential, with all it is one.
    known = np.array([[vote] * len(_VOTES) + [0.5] * len(_LOOKS) for vote in (0, 1)])
    learned, weight = np.vstack([table, known]), np.append(counts, [KNOWN_WEIGHT] * 2)
    truth, _ = reliabilities(learned[:, : len(_VOTES)], weight)
    beta = fit_logistic(learned, truth, weight)
    accepted = probability(table, beta) >= 0.5
    code = sum(F.col(c) * (1 << i) for i, c in enumerate(columns))
    wanted = [int(sum(int(v) << i for i, v in enumerate(row))) for row in table[accepted]]
    return voted.where(code.isin(wanted)) if wanted else voted.limit(0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added): spans (start, rank, kind, end) of each whole text, in characters, end exclusive, in order.

    `base` has what the exact patterns find and their checks pass: email, ip, card and phone. `added` has the
    credentials (secret) that the span classifier accepts. `rank` is the kind's place in `KINDS`. One row comes back for each
    input row, also where doc_id is null or repeats. Null texts are empty. Other columns are ignored.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = checkpointed(_matches(numbered), "matches")
    spans = checkpointed(_spans(matches), "spans")
    base = spans.where((F.col("kind") != "secret") & _valid(F.col("kind"), F.col("value")))
    added = _classified(_votes(spans.where("kind = 'secret'")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    every = base.select("row_id", span.alias("span"), F.lit(False).alias("new")).union(added.select("row_id", span, F.lit(True)))
    of = lambda new: F.array_sort(F.collect_list(F.when(F.col("new") == new, F.col("span"))))
    grouped = every.groupBy("row_id").agg(of(False).alias("base"), of(True).alias("added"))
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: BIGINT, rank: INT, kind: STRING, end: BIGINT>>)")
    return matches.select("row_id", "doc_id").join(grouped, "row_id", "left").select("doc_id", *(F.coalesce(x, none).alias(x) for x in ("base", "added")))
