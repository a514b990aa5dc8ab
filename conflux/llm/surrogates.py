"""Replaces personal data in text by made-up values that keep the text usable.

Every detected entity gets a surrogate drawn from a keyed hash: the same person, address or
number becomes the same surrogate everywhere (coreference), of the same type, format, script
and gender. Different entities must get different surrogates, none of which is a real value of
the corpus: Spark checks the distinct entities against each other and draws again where two
clash. Only those few draws are joined back to the texts; all others are recomputed in place.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.llm.storage import stored

_CAPITALS = "".join(c for c in map(chr, [*range(0x590), *range(0x1E00, 0x2000)]) if c.isupper())
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])", re.ASCII)
_IP = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)", re.ASCII)
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.ASCII)
_DATE = re.compile(r"(?<![\w-])(?:19|20)\d\d-[01]\d-[0-3]\d(?!\d)", re.ASCII)
#: Complete formats, after which another number may follow: cards, telephone numbers, and digits without spaces.
_TELEPHONE = r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}"
_COMPLETE = (
    rf"(?:(?:50|5[6-8]|6\d)\d\d(?: \d{{4}}){{3}} \d{{3}}(?![.-]?\d| \d{{3}}[ -]\d{{4}}(?!\d))|\d{{4}}(?: \d{{4}}){{3}}|\d{{4}} \d{{6}} \d{{5}}"
    rf"|(?:\+?1[ .-]{{1,2}})?(?:{_TELEPHONE}|[2-9]\d\d \d{{3}}[ -]\d{{4}})|\(?\d(?:[.()-]{{0,2}}\d){{8,18}})(?!\w|[.()-]{{1,2}}\d)"
)
#: Other numbers are grouped in any way, and end where a complete one or a new area code begins.
_NUMBER = re.compile(
    rf"(?<![\w.])(?:{_COMPLETE}|(?!\d{{1,8}} {{1,2}}{_TELEPHONE}(?!\w))(?:\+|\+?\()?\d(?:[ .()-]{{0,2}}\d){{8}}"
    rf"(?:(?! {{1,2}}(?:{_COMPLETE}|\(?0\d(?:[ .()-]{{0,2}}\d){{7}}))[ .()-]{{0,2}}\d){{0,10}}(?!\w))",
    re.ASCII,
)
#: Forms of address by gender; names follow them.
_MALE = "Mr|Sir|Herr|Herrn|Monsieur|Señor|Sr|Signor|г-н|господин|κύριος"
_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Mlle|Señora|Sra|Signora|г-жа|госпожа|κυρία"
#: Titles that say nothing about gender; they may also follow another form of address, as in Frau Dr. Weiss.
_TITLE = "Dr|Prof|Professor|Doktor|Doctor|Dra|Dott|Rev|Judge|Senator|President|д-р|проф|профессор|δρ"
#: Between a form of address and a name, and between names: spaces of any kind, with one line break at most.
_GAP = r"(?:[^\S\n]{0,3}\n[^\S\n]{0,3}|[^\S\n]{1,3})"
#: Initials and capitalised words, which may begin with a short article as in al-Masri; and words that link parts of a name.
_NAME = rf"(?!(?:{_MALE}|{_FEMALE}|{_TITLE})(?!\w))(?:[{_CAPITALS}]\.|(?:[a-z]{{1,2}}['’-])?[{_CAPITALS}][\w'’-]*)"
_LINKS = "(?:(?:van|von|vom|der|den|de|del|della|di|da|dos|das|do|du|la|le|ter|ten|zu|zum|zur|bin|ibn|al|el|af|av|y) )*"
_PERSON = re.compile(rf"(?<!\w)(?:({_MALE})|({_FEMALE})|(?:{_TITLE}))\.?{_GAP}(?:(?:{_TITLE})\.?{_GAP})*({_LINKS}{_NAME}(?:(?: |(?<=\.)){_LINKS}{_NAME})*)")
_NAMES = re.compile(rf"(?<![\w'’-]){_NAME}")

#: How often a surrogate is drawn again. Each time, a free one is found for all but the share of its format that is taken.
DRAWS = 64

#: Syllables and gendered endings of made-up names, by script.
_SYLLABLES = {
    "latin": ("ba be bo da de do fa fe ga go ha ka ke la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se so ta te ti to va ve vi".split(), "n", "na"),
    "cyrillic": ("ба бе бо ва ве ви га го да де до за зи ка ко ла ле ли ло ма ме ми мо на не ни но па по ра ре ри ро са се си та те ти то".split(), "н", "на"),
    "greek": ("βα βε γα γο δα δε ζα θα κα κο λα λε λι λο μα με μι μο να νε νι νο πα πε ρα ρε ρι ρο σα σε σι τα τε τι το φα φι χα".split(), "ς", "να"),
}


def _stream(key: bytes, *parts: str) -> Iterator[int]:
    """Endless keyed numbers from 0 to 65535 for an entity."""
    seed, block = hmac.new(key, "\x1f".join(parts).encode("utf-8", "replace"), hashlib.sha256).digest(), 0
    while True:
        digest = hashlib.sha256(seed + block.to_bytes(4, "big")).digest()
        yield from (int.from_bytes(digest[i : i + 2], "big") for i in range(0, 32, 2))
        block += 1


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity, in order and without overlaps.

    Values are normalised so that spellings of one entity agree: addresses in lower case, numbers
    as digits. Given and family names are separate entities, so a family name on its own keeps its
    surrogate. The family name is the last of the names that follow a form of address.
    """
    found, names = [], {}
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    found += [(*m.span(), "ip", m[0]) for m in _IP.finditer(text)]
    found += [(*m.span(), "iban", m[0].replace(" ", "")) for m in _IBAN.finditer(text)]
    undated = _DATE.sub(lambda m: "/" * len(m[0]), text)
    found += [(*m.span(), "number", re.sub(r"\D", "", m[0])) for m in _NUMBER.finditer(undated)]
    for m in _PERSON.finditer(text):
        parts = [(n.start() + m.start(3), re.sub("['’]s?$", "", n[0].rstrip("."))) for n in _NAMES.finditer(m[3])]
        found += [(at, at + 1, "initial", word.lower()) for at, word in parts if len(word) == 1]
        words = [word for _, word in parts if len(word) > 1]
        for i, word in enumerate(words):
            names[word] = names[word.upper()] = "family" if i == len(words) - 1 else "male" if m[1] else "female" if m[2] else names.get(word, "given")
    if names:
        # Later mentions without a form of address belong to the same person.
        again = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?!\w)")
        found += [(*m.span(), names[m[0]], m[0].lower()) for m in again.finditer(text)]
    out: list[tuple[int, int, str, str]] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or entity[0] >= out[-1][1]:
            out.append(entity)
    return out


def _luhn(digits: str) -> int:
    return sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)), start=1)) % 10


def surrogate(key: bytes, kind: str, value: str, draw: int = 0) -> str:
    """The normalised surrogate of an entity; a later ``draw`` gives another one."""
    numbers = _stream(key, kind, value, str(draw))

    def pick(choices: list[str] | str) -> str:
        return choices[next(numbers) % len(choices)]

    if kind == "email":
        name, _, domain = value.partition("@")
        hosts, *top = domain.rsplit(".", 1)
        shared = _stream(key, "domain", hosts)
        return _like(name, numbers) + "x" * (draw // 4) + "@" + _like(hosts, shared) + "." + top[0]
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "iban":
        return value[:2] + "".join(str(next(numbers) % 10) if c.isdigit() else pick("ABCDEFGHJKLMNPQRSTUVWXYZ") for c in value[2:])
    if kind == "number":
        # The first digit stays while there is room, so that the number remains one of its kind.
        first = value[0] if draw < 8 else str(1 + next(numbers) % 9)
        digits = first + "".join(str(next(numbers) % 10) for _ in value[1:])
        if len(value) >= 13 and _luhn("0" + value) == 0:
            digits = next(d for d in (digits[:-1] + str(n) for n in range(10)) if _luhn("0" + d) == 0)
        return digits
    script = "cyrillic" if re.match("[а-яё]", value) else "greek" if re.match("[α-ωά-ώ]", value) else "latin"
    syllables, male, female = _SYLLABLES[script]
    if kind == "initial":
        return pick([x[0] for x in syllables if x[0] != value])
    return "".join(pick(syllables) for _ in range(3 + draw // 4)) + {"male": male, "female": female}.get(kind, "")


def _like(shape: str, numbers: Iterator[int]) -> str:
    """Letters for letters and digits for digits; everything else stays."""
    return "".join(str(next(numbers) % 10) if c.isdigit() else chr(97 + next(numbers) % 26) if c.isalpha() else c for c in shape)


def _styled(surrogate_: str, kind: str, original: str) -> str:
    """The surrogate in the format of one mention: its separators and its case."""
    if kind in ("number", "iban"):
        chars = iter(surrogate_)
        return "".join(next(chars) if c.isalnum() else c for c in original)
    if original.isupper():
        return surrogate_.upper()
    return surrogate_.capitalize() if kind in ("male", "female", "given", "family") and original[:1].isupper() else surrogate_


def _clashing_draws(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, draw) for the entities whose first surrogate is taken."""

    def draw(kinds: pd.Series, values: pd.Series, draws: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, int(d)) for k, v, d in zip(kinds, values, draws)], dtype=object)

    kept, number = None, 0
    waiting = real = found
    while True:
        drawn = waiting.withColumn("draw", F.lit(number)).withColumn("made", F.pandas_udf(draw, "string")("kind", "value", "draw"))
        drawn = stored(drawn.select("kind", "value", "draw", "made"), "surrogates")
        first = drawn.groupBy("kind", "made").agg(F.min("value").alias("value"))
        free = first.join(real.select("kind", F.col("value").alias("made")), ["kind", "made"], "left_anti")
        if kept is not None:
            free = free.join(kept.select("kind", "made"), ["kind", "made"], "left_anti")
        free = free.join(drawn, ["kind", "made", "value"]).select("kind", "value", "draw", "made")
        kept = stored(free if kept is None else kept.unionByName(free), "surrogates")
        waiting = stored(drawn.join(kept, ["kind", "value"], "left_anti").select("kind", "value"), "surrogates")
        if waiting.isEmpty():
            return kept.where("draw > 0").select("kind", "value", "draw")
        if number == DRAWS:
            kinds = ", ".join(r.kind for r in waiting.select("kind").distinct().collect())
            raise ValueError(f"no free surrogates: the texts hold most values of some format ({kinds})")
        number += 1


def replaced(docs: DataFrame, key: bytes, text_col: str = "text", name: str = "clean_text", count: str = "n_entities") -> DataFrame:
    """All columns of ``docs``, with the text free of personal data as ``name`` and the replacements as ``count``.

    Detected: e-mail and IP addresses, IBANs, telephone, card and other numbers of 9 to 19 digits,
    and names after a form of address or a title. ValueError is raised if the texts hold so many values of
    one format that no free surrogates are left. Whoever holds ``key`` can repeat the surrogates but not
    reverse them. NULL stays NULL with a count of 0; texts without entities stay as they are.
    Existing columns called ``name`` or ``count`` are replaced.
    """
    # There are too few letters for every initial to get one of its own.
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({(k, v) for _, _, k, v in entities(t) if k != "initial"}) if isinstance(t, str) else [] for t in texts])

    mention = F.explode(F.pandas_udf(find, "array<struct<kind: string, value: string>>")(text_col)).alias("e")
    mentions = stored(docs.select(F.xxhash64(text_col).alias("_of"), mention).select("_of", "e.*").distinct(), "entities")
    clashing = _clashing_draws(mentions.select("kind", "value").distinct(), key)
    pairs = F.collect_list(F.struct(F.concat_ws("\x1f", "kind", "value"), "draw"))
    draws = stored(mentions.join(clashing, ["kind", "value"]).groupBy("_of").agg(F.map_from_entries(pairs).alias("_draws")), "later-draws")

    def rewrite(texts: pd.Series, later: pd.Series) -> pd.DataFrame:
        rows = []
        for text, known in zip(texts, later):
            if not isinstance(text, str):
                rows.append((None, 0))
                continue
            known, parts, at, found = dict(known or {}), [], 0, entities(text)
            for start, end, kind, value in found:
                made = surrogate(key, kind, value, known.get(f"{kind}\x1f{value}", 0))
                parts += [text[at:start], _styled(made, kind, text[start:end])]
                at = end
            rows.append(("".join([*parts, text[at:]]), len(found)))
        return pd.DataFrame(rows, columns=["text", "n"])

    joined = docs.withColumn("_key", F.xxhash64(text_col)).join(draws, F.col("_key") == F.col("_of"), "left")
    made = joined.withColumn("_made", F.pandas_udf(rewrite, "text string, n long")(text_col, "_draws"))
    return made.withColumns({name: F.col("_made.text"), count: F.col("_made.n")}).drop("_key", "_of", "_draws", "_made")
