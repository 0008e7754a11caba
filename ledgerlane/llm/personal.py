"""Finding personal data by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers; what they accept always stands.  Other number-like
spans are only candidates: grouped numbers, long runs of digits, account and
passport numbers with letters, and the parts of what a fixed pattern matched but
its check refused, as two cards side by side.  Four labelers (pattern, gazetteer,
context, check digits) vote on every span; expectation-maximisation estimates from the votes alone how
reliable each labeler is and how likely a span is personal.  These soft labels
then train the final classifier, a naive Bayes model over the shape and
surroundings of a span, which decides on the candidates.

Texts are only read through built-in column functions.  The driver sees counts
per vote pattern and per feature value, whose number is fixed by this module.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import before_each, let, part, pieces, total

KINDS = ("email", "ip", "card", "phone", "number")
# Possessive forms match the same spans as the plain patterns in time linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# An international phone number that runs on into other numbers, an account number in groups of four,
# a run of digits and capitals with five digits at least, and digits in groups.
LONG_PHONE = r"\+[0-9](?:[\x20().-]{0,3}[0-9]){8,14}(?![0-9])"
GROUPED_ACCOUNT = r"[A-Z]{2}[0-9]{2}\x20[A-Z0-9]{4}(?:\x20(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?:\x20(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?"
RUN = r"(?=(?:[A-Z]{0,6}[0-9]){5})[A-Z0-9]{7,34}"
GROUPS = r"\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,5}){1,4}"
CANDIDATE = rf"{LONG_PHONE}|(?<![0-9A-Za-z.,+-])(?:{GROUPED_ACCOUNT}|{RUN}|{GROUPS})(?![0-9A-Za-z]|[.,-][0-9])"
CARD_DIGITS = range(12, 20)

PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ACCOUNT_SHAPE = r"^[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}$"
CARD_SHAPE = r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}$|^[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{4,5}$"
PHONE_SHAPE = r"^\+|^0?[0-9]{10}$|^\(?[0-9]{3}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
DATE_SHAPE = r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|[0-9]{4}[\x20/-][0-9]{2,4}|(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:[0-2][0-9]|3[01])(?:[0-9]{4}|[0-9]{6})?)$"
# Dialling and area prefixes that personal numbers commonly start with, and leading digits of years.
PERSONAL_PREFIXES = r"^(?:0[1-9]|555|800|888|877|866|212|310|415|646|917)"
YEAR_PREFIXES = r"^(?:19|20)[0-9]{2}(?![0-9])"
CUES = r"(?:phone|tel|mobile|cell|call|fax|contact|ssn|social security|passport|iban|account|card|telefon|handy|rufen|konto|téléphone|portable|appel|compte|teléfono|móvil|llame|cuenta|tarjeta)[^\n]{0,12}$"
COUNTER_CUES = r"(?:version|page|chapter|section|figure|table|isbn|issn|order|invoice|art|no|seite|kapitel|página|capítulo|chapitre)[.:#\x20]{0,3}$"

CONTEXT = 40
EM_ROUNDS = 50
THRESHOLD = 0.9
SMOOTHING = 1.0


def _found(text: Column, pattern: str, kind: str) -> Column:
    """All matches as ``start, kind, end, match``; offsets in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The last gap follows the last match and has no partner.
    pairs = F.zip_with(matches, F.split(text, pattern, -1), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    pairs = F.filter(pairs, lambda x: x["match"].isNotNull())

    def span(x: Column, at: Column) -> Column:
        start = at + F.length(x["gap"])
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(x["match"])).alias("end"), x["match"].alias("match"))

    lengths = lambda p: F.transform(p, lambda x: F.length(x["gap"]) + F.length(x["match"]))
    return let(pairs, lambda p: F.zip_with(p, before_each(lengths(p), F.lit(0), lambda a, n: a + n), span))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right, doubling every second digit from the right."""

    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    return total(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)) % 10 == 0


def _account_check(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97, letters counting from 10."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    digits = F.transform(F.split(turned, ""), lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(c.try_cast("int")))
    return F.aggregate(digits, F.lit(0), lambda acc, d: F.when(d.isNull(), acc).otherwise((acc * F.when(d > 9, 100).otherwise(10) + d) % 97).cast("int")) == 1


def _card_parts(text: Column) -> Column:
    """Whole groups inside refused card matches that have the length and check digit of a card."""
    refused = F.filter(_found(text, CARD, "card"), lambda s: let(_digits(s["match"]), lambda d: (F.length(d) > CARD_DIGITS[0]) & ~F.when(F.length(d) < CARD_DIGITS.stop, _luhn(d)).otherwise(False)))

    def parts(s: Column) -> Column:
        # Each group of digits with what follows it.  A card has a separator after each digit at most;
        # one more character shows where a group ends.
        ahead = F.regexp_extract_all(s["match"], F.lit(rf"(?=([0-9\x20-]{{1,{2 * CARD_DIGITS[-1]}}}))[0-9]++"), F.lit(1))
        lengths = F.transform(F.split(s["match"], "[\x20-]"), lambda g: F.length(g) + 1)
        starts = F.transform(before_each(lengths, F.lit(0), lambda a, n: a + n), lambda at: s["start"] + at)

        def at(ahead: Column, start: Column) -> Column:
            found = F.array(*[F.regexp_extract(ahead, rf"^[0-9](?:[\x20-]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in CARD_DIGITS])
            whole = F.filter(found, lambda m: F.when(m != "", _luhn(_digits(m))).otherwise(False))
            return F.transform(whole, lambda m: F.struct(start.alias("start"), F.lit(KINDS.index("number")).alias("kind"), (start + F.length(m)).alias("end"), m.alias("match")))

        return F.flatten(F.zip_with(ahead, starts, at))

    return F.flatten(F.transform(refused, parts))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns that pass their checks, in order of start and kind."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    between = lambda s, low, high: F.length(_digits(s["match"])).between(low, high)
    card = lambda s: between(s, 12, 19) & let(_digits(s["match"]), lambda d: F.when(F.length(d) <= 19, _luhn(d)).otherwise(False))
    numbers = F.concat(
        F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_found(text, IP, "ip"), lambda s: s["match"].rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$"))).otherwise(none),
        F.filter(_found(text, CARD, "card"), card),
        F.when(text.contains("+"), F.filter(_found(text, PHONE, "phone"), lambda s: between(s, 9, 15))).otherwise(none),
    )
    return F.array_sort(
        F.concat(F.when(text.contains("@"), _found(text, EMAIL, "email")).otherwise(none), F.when(text.rlike("[0-9]"), numbers).otherwise(none))
    )


def _free(spans: Column, base: Column) -> Column:
    """``base`` and the different ones of ``spans`` that overlap none of it."""
    fixed = lambda s: s["kind"] < KINDS.index("number")
    far = F.lit(2**31 - 1)

    def choose(merged: Column) -> Column:
        reached = before_each(F.transform(merged, lambda s: F.when(fixed(s), s["end"]).otherwise(0)), F.lit(0), F.greatest)
        starts = F.transform(F.reverse(merged), lambda s: F.when(fixed(s), s["start"]).otherwise(far))
        following = F.reverse(before_each(starts, far, F.least))
        room = F.zip_with(reached, following, lambda a, b: F.struct(a.alias("from"), b.alias("to")))
        free = lambda s, i, r: (s["start"] >= r["from"]) & (s["end"] <= r["to"]) & ((i == 0) | (F.get(merged, i - 1) != s))
        return let(room, lambda r: F.filter(merged, lambda s, i: fixed(s) | free(s, i, F.get(r, i))))

    return let(F.array_sort(F.concat(base, spans)), choose)


def detect(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``__base`` (accepted spans) and ``__spans`` (every span with its votes and features)."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    parts = F.when(body.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), _card_parts(body)).otherwise(none)
    more = F.when(body.rlike("[0-9]{2}|(?:[0-9][A-Z]+){4}[0-9]"), F.concat(_found(body, CANDIDATE, "number"), parts)).otherwise(none)
    spans = _free(more, F.col("__base"))

    def observed(s: Column, cut: Column) -> Column:
        before = F.lower(part(cut, F.greatest(F.lit(0), s["start"] - CONTEXT), F.least(s["start"], F.lit(CONTEXT))))
        vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
        digits = _digits(s["match"])
        fixed = s["kind"] < KINDS.index("number")
        card = s["match"].rlike(r"^[0-9\x20-]+$") & F.length(digits).between(CARD_DIGITS[0], CARD_DIGITS[-1])
        checked = F.when(card, _luhn(digits)).when(s["match"].rlike(ACCOUNT_SHAPE), _account_check(s["match"]))
        # On its own, a card beside another number would have passed the fixed pattern and gets the same votes.
        fixed = fixed | F.when(card & s["match"].rlike(CARD_SHAPE), _luhn(digits)).otherwise(False)
        shaped = s["match"].rlike(PHONE_SHAPE) | s["match"].rlike(ACCOUNT_SHAPE)
        return F.struct(
            s["start"].alias("start"),
            s["kind"].alias("kind"),
            s["end"].alias("end"),
            vote(fixed | shaped & ~s["match"].rlike(DATE_SHAPE), s["match"].rlike(DATE_SHAPE)).alias("pattern"),
            vote(fixed & ~digits.rlike(YEAR_PREFIXES) | digits.rlike(PERSONAL_PREFIXES), digits.rlike(YEAR_PREFIXES)).alias("gazetteer"),
            vote(before.rlike(CUES), before.rlike(COUNTER_CUES)).alias("context"),
            vote(checked, ~checked).alias("check"),
            F.least(F.length(digits), F.lit(20)).alias("length"),
            F.least(F.size(F.split(s["match"], "[^0-9]+")), F.lit(6)).alias("groups"),
        )

    return docs.select("*", base_spans(body).alias("__base")).select("*", let(pieces(body), lambda cut: F.transform(spans, lambda s: observed(s, cut))).alias("__spans"))


VOTES = ("pattern", "gazetteer", "context", "check")
FEATURES = (*VOTES, "length", "groups")


def label_model(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely a span is personal, for each pattern of votes, by expectation-maximisation.

    Votes are taken as independent given the truth; each labeler has its own
    chance of every vote on personal and on other spans.
    """
    belief = {v: 1 / (1 + math.exp(-2.0 * sum(v))) for v in counts}
    for _ in range(EM_ROUNDS):
        weight = {True: SMOOTHING, False: SMOOTHING}
        seen: dict[tuple[bool, int, int], float] = {}
        for votes, n in counts.items():
            for truth, p in ((True, belief[votes]), (False, 1 - belief[votes])):
                weight[truth] += n * p
                for labeler, vote in enumerate(votes):
                    seen[truth, labeler, vote] = seen.get((truth, labeler, vote), SMOOTHING) + n * p
        for votes in counts:
            odds = math.log(weight[True] / weight[False])
            for labeler, vote in enumerate(votes):
                odds += math.log(seen[True, labeler, vote] / (weight[True] + 2 * SMOOTHING))
                odds -= math.log(seen[False, labeler, vote] / (weight[False] + 2 * SMOOTHING))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train(detected: DataFrame) -> tuple[Column, Column] | None:
    """The classifier: prior log odds, and log odds per feature value; None without spans."""
    spans = detected.select(F.explode("__spans").alias("s")).select("s.*")
    rows = spans.groupBy(*FEATURES).count().collect()  # at most 3 * 3 * 3 * 3 * 21 * 7 rows
    if not rows:
        return None
    counts: dict[tuple[int, ...], int] = {}
    for r in rows:
        votes = tuple(r[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + r["count"]
    belief = label_model(counts)
    weight = [SMOOTHING, SMOOTHING]
    seen: dict[tuple[str, int], list[float]] = {}
    for r in rows:
        p = belief[tuple(r[v] for v in VOTES)]
        for truth, part in enumerate((1 - p, p)):
            weight[truth] += part * r["count"]
            for f in FEATURES:
                seen.setdefault((f, r[f]), [SMOOTHING, SMOOTHING])[truth] += part * r["count"]
    prior = math.log(weight[1] / weight[0])
    odds = {f"{f}{v}": math.log(yes / weight[1]) - math.log(no / weight[0]) for (f, v), (no, yes) in seen.items()}
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(odds.items()))])
    return F.lit(prior), table


def accept(detected: DataFrame, model: tuple[Column, Column] | None) -> DataFrame:
    """Add ``__accepted``: base spans and the candidates the classifier takes for personal."""
    limit = math.log(THRESHOLD / (1 - THRESHOLD))

    def personal(s: Column) -> Column:
        if model is None:
            return s["kind"] < KINDS.index("number")
        prior, table = model
        score = sum((F.coalesce(F.try_element_at(table, F.concat(F.lit(f), s[f].cast("string"))), F.lit(0.0)) for f in FEATURES), prior)
        return (s["kind"] < KINDS.index("number")) | (score > limit)

    accepted = F.transform(F.filter("__spans", personal), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return detected.select("*", F.array_sort(accepted).alias("__accepted"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def described(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    name = lambda s: F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced as one.  Null texts stay null; rows without
    personal data come through unchanged.
    """
    rows = docs.select(F.struct("*").alias("__row"), F.col(f"`{text}`").alias("__text"))
    found = detect(rows, "__text")
    found = accept(found, train(found))
    body = F.col("__text")

    def masked(cut: Column) -> Column:
        name = lambda s: F.get(F.array(*[F.lit(f"<{k}>") for k in KINDS]), s["kind"])
        reached = before_each(F.transform("__accepted", lambda s: s["end"]), F.lit(0), F.greatest)
        replace = lambda s, at: F.when(s["start"] >= at, F.concat(part(cut, at, s["start"] - at), name(s))).otherwise("")
        end = F.array_max(F.transform("__accepted", lambda s: s["end"]))
        return F.concat(F.array_join(F.zip_with("__accepted", reached, replace), ""), F.substring(body, end + 1, F.length(body)))

    clean = let(pieces(body), masked)
    clean = F.when(F.size("__accepted") > 0, clean).otherwise(body)
    return found.select(*[(clean if c == text else F.col("__row").getField(c)).alias(c) for c in docs.columns])
