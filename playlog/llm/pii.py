"""Personal data found by weak supervision, with SQL functions alone.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Other personal data (access tokens, account numbers, names, street
addresses) has no reliable pattern: every word-like run with a digit, every
identifier written in groups, and what looks like a name or an address by its
form, a list of given names or the words before it is a candidate.  Labelers
that look at its form, at lists of telling words and at its context vote on it.  Expectation-maximisation estimates how reliable each
labeler is from their agreement over the whole corpus, and a span classifier is
fitted to the resulting probabilities.  It decides alone which candidates are
personal, also where no labeler voted.

Spans are counted in code points, the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; those from ``secret`` on come from the classifier.
KINDS = ("email", "ip", "card", "phone", "secret", "name", "address")
_LOCAL = r"A-Za-z0-9._%+-"
# A match of an address starts where its run of characters starts or the last match ended, which spares long runs
# from being tried at every character.  Possessive groups keep Java's matcher from recursing.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# An equals sign ends a run, and belongs to it only as padding.
RUN = r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_+/.-]{6,}+(?:={1,2}+(?![^\x20\x09-\x0D\"'`,;)]))?+"
# Account numbers such as IBANs in groups of four, and digits in three groups or more.
GROUPED = (
    r"(?<![A-Za-z0-9_+/.-])(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3})?+"
    r"|[0-9]{2,5}+(?:\x20[0-9]{2,5}+){2,}+)(?![A-Za-z0-9])"
)

GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Mark|Paul|Steven|Andrew|"
    "George|Kevin|Brian|Edward|Peter|Henry|Jack|Oliver|Harry|Samuel|Benjamin|Alexander|Mary|Patricia|Jennifer|Linda|"
    "Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Nancy|Lisa|Margaret|Sandra|Emily|Emma|Olivia|Sophia|Anna|Laura|Julia|Alice|"
    "Jean|Pierre|Michel|Philippe|Nicolas|François|Louis|Marie|Nathalie|Isabelle|Sophie|Camille|Hans|Klaus|Jürgen|Wolfgang|"
    "Stefan|Andreas|Ursula|Monika|Petra|Sabine|José|Juan|Carlos|Luis|Javier|Miguel|Antonio|María|Carmen|Ana|Lucía|Giovanni|"
    "Marco|Giulia|Francesca|Mohammed|Muhammad|Ahmed|Ali|Fatima|Aisha|Wei|Yuki|Hiroshi|Priya|Raj|Ivan|Olga|Natalia|Dmitri"
)
#: What stands right before a name.
TITLES = r"Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora|[Nn]ame|[Nn]ame\x20is|[Cc]ontact|[Dd]ear|[Ss]igned|[Pp]atient"
_PROPER = r"\p{Lu}[\p{L}'’-]{1,30}+"
NAME = (
    rf"(?<![\p{{L}}0-9])(?:(?:{GIVEN_NAMES})(?:\x20(?:\p{{Lu}}\.|{_PROPER})){{1,3}}+"
    rf"|(?<=(?<![\p{{L}}0-9])(?:{TITLES})[.:]?\x20){_PROPER}(?:\x20(?:\p{{Lu}}\.|{_PROPER})){{0,3}}+)"
)
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Way|Terrace"
ADDRESS = (
    rf"(?<![\p{{L}}0-9])(?:[0-9]{{1,5}}+[A-Za-z]?,?\x20(?:{_PROPER}\x20){{1,3}}(?:{_STREET})(?!\p{{L}})"
    rf"|[0-9]{{1,5}}+,?\x20(?:rue|avenue|boulevard|place|chemin)\x20(?:(?:de|du|des|la|le|les)\x20|[dl]['’]){{0,2}}{_PROPER}(?:\x20{_PROPER})?+"
    rf"|\p{{Lu}}\p{{Ll}}{{1,30}}?(?:straße|strasse|weg|allee|platz|gasse)\x20[0-9]{{1,4}}+[a-z]?(?!\p{{L}})"
    rf"|(?:Calle|Via|Avenida)\x20{_PROPER}(?:\x20{_PROPER})?+,?\x20[0-9]{{1,4}}+)"
)
# The first three begin with a capital or a digit, which spares most characters from being tried.
CANDIDATE = rf"(?=[\p{{Lu}}0-9])(?:{ADDRESS}|{NAME}|{GROUPED})|{RUN}"

#: Words that announce a secret or an identifier, and words that announce a harmless number.
TELLING = "token|key|secret|password|passwd|pwd|apikey|auth|bearer|credential|ssn|iban|passport|account|licence|license"
HARMLESS = "page|chapter|figure|table|version|isbn|doi|issue|volume|section|commit|build|sha"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(values: Column) -> Column:
    """Sum of every integer of an array and all before it.

    Each pass adds the sum that ends 1, 2, 4, ... places earlier, so a long
    array takes a few passes more instead of a copy for each element.
    """

    def add(sums: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - back), F.lit(0)))

    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values).cast("long"))) - 1)
    return F.when(F.size(values) < 2, values).otherwise(F.aggregate(passes, values, add))


def matches(text: Column, pattern: str) -> Column:
    """Every match with its bounds, and the characters beside it, as an array of structs."""
    split = F.struct(
        F.split(text, pattern, -1).alias("rest"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    def describe(x: Column, ends: Column) -> Column:
        def found(hit: Column, i: Column) -> Column:
            end = F.get(ends, i)
            return F.struct(
                (end - F.length(hit)).alias("start"),
                end.alias("end"),
                hit.alias("value"),
                F.right(F.get(x["rest"], i), F.lit(24)).alias("before"),
                F.left(F.get(x["rest"], i + 1), F.lit(8)).alias("after"),
            )

        return F.transform(x["hit"], found)

    def locate(x: Column) -> Column:
        sizes = F.transform(x["hit"], lambda hit, i: F.length(F.get(x["rest"], i)) + F.length(hit))
        return let(running_sums(sizes), lambda ends: describe(x, ends))

    return let(split, locate)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""
    each = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
        lambda d, i: d.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (d.cast("int") > 4), 9).otherwise(0),
    )
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns: an array of (kind, start, end), by kind and start."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")

    def of(kind: int, there: Column, pattern: str, holds: Callable[[Column], Column]) -> Column:
        found = F.transform(
            F.filter(matches(text, pattern), lambda m: holds(m["value"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")),
        )
        return F.when(there, found).otherwise(none)

    return F.concat(
        of(0, text.contains("@"), EMAIL, lambda v: F.lit(True)),
        of(1, text.rlike(r"[0-9]\.[0-9]"), IP, _is_ip),
        of(2, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), CARD, _is_card),
        of(3, text.contains("+"), PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _marks(base: Column) -> Column:
    """For each kind of base span, a byte for every character up to the last span: 1 inside spans, 0 between them.

    A candidate then looks only at its own characters, however many spans there are.
    """

    def of(own: Column) -> Column:
        def upto(s: Column, i: Column) -> Column:
            gap = s["start"] - F.coalesce(F.get(own, i - 1)["end"], F.lit(0))
            return F.concat(F.repeat(F.lit("0"), gap), F.repeat(F.lit("1"), s["end"] - s["start"]))

        return F.array_join(F.transform(own, upto), "").cast("binary")

    return F.transform(F.array(*map(F.lit, range(4))), lambda kind: let(F.filter(base, lambda s: s["kind"] == kind), of))


def candidates(text: Column, base: Column) -> Column:
    """Possible personal data outside the base spans, with the labelers' votes and the classifier's features."""

    def describe(m: Column) -> Column:
        value, size = m["value"], F.length(m["value"])
        word = F.lower(F.regexp_extract(m["before"], r"([A-Za-z]+)[^A-Za-z0-9]*$", 1))
        assigned = m["before"].rlike("[=:][\\x20\"']*$")
        quoted = m["before"].rlike("[\"'`]$") & m["after"].rlike("^[\"'`]")
        hexadecimal = value.rlike("^[0-9a-fA-F]+$") & value.rlike("[a-fA-F]")
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        number = value.rlike("^[0-9.,/-]+$")
        address, name = value.rlike(f"^(?:{ADDRESS})$"), ~value.rlike("[0-9]")
        known = value.rlike(rf"^(?:{GIVEN_NAMES})\x20")
        titled = m["before"].rlike(rf"(?<![\p{{L}}0-9])(?:{TITLES})[.:]?\x20$")
        grouped = value.contains(" ")
        spoken = address | name | (grouped & mixed)
        # each family is learned by itself, as labelers that never vote on it would count against it
        family = F.when(address, "address").when(name, "name").when(grouped, "groups").otherwise("run")
        votes = [
            _vote(
                address | (name & known) | (hexadecimal & (size >= 32)) | (mixed & (size >= 24)),
                (number & (size < 12)) | value.rlike(r"^[0-9]+(\x20[0-9]+)+$"),
            ),
            _vote(word.rlike(f"^({TELLING})$") | (name & titled), word.rlike(f"^({HARMLESS})$")),
            _vote(assigned, m["after"].rlike(r"^[\x20]?(%|kg|km|cm|mm|px)")),
            # names, addresses and account numbers belong in sentences, other identifiers do not
            _vote(quoted, ~spoken & m["before"].rlike(r"[A-Za-z,]\x20$") & m["after"].rlike(r"^[\x20,.][A-Za-z\x20]")),
        ]
        shape = F.when(address, "address").when(name, F.when(known, "known name").otherwise("name"))
        shape = shape.when(grouped, F.when(mixed, "account").otherwise("groups")).when(hexadecimal, "hex").when(number, "number").when(mixed, "mixed").otherwise("other")
        features = [
            F.concat(F.lit("shape "), shape),
            F.concat(F.lit("length "), F.least(F.floor(size / 8), F.lit(8)).cast("string")),
            F.concat(F.lit("assigned "), assigned.cast("string")),
            F.concat(F.lit("quoted "), quoted.cast("string")),
            F.concat(F.lit("word "), F.when(word.rlike(f"^({TELLING}|{HARMLESS})$"), word).otherwise("-")),
        ]
        kind = F.when(address, KINDS.index("address")).when(name, KINDS.index("name")).otherwise(KINDS.index("secret"))
        return F.struct(
            kind.alias("kind"),
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.array(*votes).alias("votes"),
            F.array(family, *(F.concat_ws(" ", family, f) for f in features)).alias("features"),
        )

    def free(c: Column, taken: Column) -> Column:
        there = lambda marks: F.contains(F.substring(marks, c["start"] + 1, c["end"] - c["start"]), F.lit(b"1"))
        return ~F.exists(taken, there)

    found = F.transform(
        let(_marks(base), lambda taken: F.filter(matches(text, CANDIDATE), lambda m: free(m, taken))), describe
    )
    none = F.array().cast("array<struct<kind:int,start:int,end:int,votes:array<int>,features:array<string>>>")
    return F.when(text.rlike(CANDIDATE), found).otherwise(none)


def label_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates are personal for each pattern of votes, by expectation-maximisation.

    Each labeler votes yes, no or not at all, independently given the truth;
    the start takes labelers to be right three times in four.
    """
    n = sum(patterns.values())
    if not n:
        return {}
    labelers = range(len(next(iter(patterns))))
    prior = 0.5
    rates = [[{1: 0.1, 0: 0.6, -1: 0.3}, {1: 0.3, 0: 0.6, -1: 0.1}] for _ in labelers]
    truth: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            yes = prior * math.prod(rates[j][1][v] for j, v in enumerate(votes))
            no = (1 - prior) * math.prod(rates[j][0][v] for j, v in enumerate(votes))
            truth[votes] = yes / (yes + no)
        weight = {votes: (k * (1 - truth[votes]), k * truth[votes]) for votes, k in patterns.items()}
        total = [sum(w[side] for w in weight.values()) for side in (0, 1)]
        prior = min(0.99, max(0.01, total[1] / n))
        for j in labelers:
            for side in (0, 1):
                for v in (1, 0, -1):
                    held = sum(w[side] for votes, w in weight.items() if votes[j] == v)
                    rates[j][side][v] = (held + 1) / (total[side] + 3)
    return truth


@dataclass
class SpanModel:
    """Weights of the features in the log-odds that a candidate is personal."""

    bias: float
    weights: dict[str, float]

    def accepts(self, features: Column) -> Column:
        known = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair)) if self.weights else None
        if known is None:
            return F.lit(False)
        odds = F.aggregate(
            features, F.lit(self.bias), lambda s, f: s + F.coalesce(F.element_at(known, f), F.lit(0.0))
        )
        return odds > 0


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Learns the span classifier from the unlabelled column ``text`` of all rows.

    The first feature of a candidate is its family, and each family has its own
    weights.  Candidates are counted by their votes and features, whose combinations are
    limited by the labelers and not by the data; only these counts reach the
    driver.  A corpus without candidates gives a model that accepts none.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.explode(candidates(text, base_spans(text))).alias("c"))
    counts = found.groupBy("c.votes", "c.features").count().collect()
    weights: dict[str, float] = {}
    for family in sorted({r.features[0] for r in counts}):
        own = [r for r in counts if r.features[0] == family]
        patterns: dict[tuple[int, ...], int] = {}
        for r in own:
            patterns[tuple(r.votes)] = patterns.get(tuple(r.votes), 0) + r["count"]
        truth = label_reliability(patterns)
        total, by_feature = [1.0, 1.0], {}
        for r in own:
            p = truth[tuple(r.votes)]
            for side, share in enumerate((1 - p, p)):
                total[side] += share * r["count"]
                for f in r.features[1:]:
                    by_feature.setdefault(f, [0.5, 0.5])[side] += share * r["count"]
        weights[family] = math.log(total[1] / total[0])
        weights |= {f: math.log(yes / total[1]) - math.log(no / total[0]) for f, (no, yes) in sorted(by_feature.items())}
    return SpanModel(0.0, weights)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Adds base_spans and spans to every row of ``docs``, which needs a text.

    Both are arrays of (kind, start, end), sorted; kind is a position in KINDS.
    spans holds the base spans and the candidates that the model accepts.  Null
    texts are empty and have none.  Columns of these two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    extra = F.transform(
        F.filter(candidates(text, F.col("base_spans")), lambda c: model.accepts(c["features"])),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    return docs.withColumn("base_spans", base_spans(text)).withColumn("spans", F.concat("base_spans", F.array_sort(extra)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share one."""
    kinds = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        fresh = s["start"] >= state["at"]
        put = F.when(fresh, F.concat(state["out"], gap, F.get(kinds, s["kind"]))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), put.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(ordered, first, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
