"""Replace personal data in texts by surrogates of the same kind and form.

A surrogate is drawn from a keyed hash of the original, so the same value gets the
same surrogate in every document, and nobody without the key can go back. All ways
to write a value count as one: addresses in any case, numbers with any separators.
Digits are replaced by digits and letters by letters in the same places. First and
family names are replaced one by one, so that a person stays the same with and without
the first name; they keep their gender and script. Card numbers are told from other
long numbers by their check digit, and surrogates have valid ones. Different values must stay
different, so the values of the whole corpus are compared on the cluster: one
whose surrogate is taken by another, or is itself somebody's real value, gets
the next draw until all are distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Iterable, Iterator
from ipaddress import ip_address

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.llm.storage import stored

#: Tables of up to so many values are broadcast to the texts; larger ones are joined by document.
BROADCAST_VALUES = 200_000

#: First names by script and gender, and family names by script.
FIRST = {
    ("latin", "f"): "Ada Alma Anna Carla Clara Edith Elena Emma Eva Greta Ida Ines Irma Julia Laura Lea Lina Lucia Marta Nina Nora Olga Paula Rosa Sara Sofia Vera".split(),
    ("latin", "m"): "Adam Alan Anton Bruno Carl Daniel David Emil Erik Felix Hugo Ivan Jakob Jonas Karl Leo Louis Marco Martin Max Oscar Otto Paul Peter Simon Tom Victor".split(),
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Ирина Мария Нина Ольга Софья".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Марк Олег Павел Роман Юрий".split(),
}
#: More first names by which names without a title are found; those that are also usual words are left out.
KNOWN = {
    "f": "Agnes Aisha Alexandra Alice Amanda Amelia Amy Andrea Angela Anita Ann Anne Annette Antonia Ashley Barbara Beatrice Bianca Birgit Brigitte Camille Carmen Carol Caroline Catherine "
    "Charlotte Chiara Chloe Christina Christine Claudia Cristina Deborah Diana Donna Dorothy Elisabeth Elizabeth Emily Erika Fatima Fiona Francesca Françoise Gabriele Giulia Hannah Heather "
    "Heike Helen Helena Ingrid Irene Isabel Isabelle Jacqueline Jane Janet Jennifer Jessica Joanna Juliane Julie Karen Karin Katharina Kathleen Katrin Kimberly Laila Linda Lisa Louise Lucy "
    "Manuela Margaret Maria Marie María Martina Mary Megan Melissa Michelle Monica Monika Nancy Natalia Natalie Nathalie Nicole Olivia Pamela Patricia Petra Priya Rachel Rebecca Renate Sabine "
    "Samantha Sandra Sarah Sharon Silvia Sophia Sophie Stefanie Stephanie Susan Susanne Teresa Theresa Ursula Valentina Valérie Veronica Victoria Virginia Yvonne "
    "Александра Анастасия Екатерина Людмила Наталья Оксана Светлана Татьяна Юлия",
    "m": "Aaron Abdul Adrian Ahmed Alberto Alejandro Alexander Alexandre Ali Andreas Andrew Anthony Antonio Arthur Benjamin Bernd Bernhard Brian Carlos Charles Christian Christoph Christopher "
    "Dennis Dieter Diego Dirk Donald Douglas Eduardo Edward Eric Ernst Fernando Florian Francesco Francisco François Frank Franz Friedrich Gary George Georg Gerald Gerhard Giovanni Giuseppe "
    "Gregory Günter Hans Harald Heinrich Heinz Helmut Henry Herbert Horst Ibrahim Jacob Jacques James Jan Jason Javier Jean Jeffrey Jeremy Jerry Joachim Joe Johann Johannes John Jonathan Jorge "
    "Jose José Joseph Joshua Juan Jürgen Justin Kenneth Kevin Klaus Kurt Larry Lars Lorenzo Lucas Ludwig Luigi Luis Lukas Manfred Manuel Marcel Mario Markus Matteo Matthew Matthias Michael "
    "Michel Miguel Mohamed Mohammed Muhammad Nicholas Nicolas Olivier Pablo Patrick Pedro Philip Philipp Philippe Pierre Rainer Ralf Raymond Richard Robert Roberto Roger Ronald Rüdiger Ryan "
    "Samuel Scott Sebastian Sergio Stefan Stephen Steven Sven Theodor Thomas Thorsten Timothy Tobias Ulrich Uwe Vincent Walter Werner William Wolfgang "
    "Александр Алексей Андрей Василий Владимир Дмитрий Евгений Игорь Константин Максим Михаил Николай Пётр Сергей",
}
GENDER = {n: g for g in "fm" for n in KNOWN[g].split() + FIRST["latin", g] + FIRST["cyrillic", g]}
#: Capitalised words that follow a first name in headings and are no family names.
NO_FAMILY = "And Of The In Is Was Or For On At To With Says Said Und Der Die Das Et Y И".split()
#: Words that make the names before them those of places and institutions.
PLACES = (
    "Academy Airport Arena Avenue Award Bay Beach Boulevard Bridge Castle Cathedral Centre Center Church City Clinic College Collection Company Conference Cottage County Court Creek Drive "
    "Falls Foundation Garden Gardens Gallery Glacier Hall Harbor Harbour Highway Hill Hills Hospital Hotel House Institut Institute Island Islands Lake Lane Library Lodge Memorial Mountain "
    "Mountains Museum Palace Park Peak Peninsula Place Platz Plaza Prize River Road School Springs Square Stadium Station Stiftung Strait Straße Street Terminal Theater Theatre Tower Trail "
    "Trophy Universität University Valley Village"
).split()
#: Those of them that are also family names.
PLACES_AND_FAMILIES = "Castle Church Court Garden Hall Hill Hills House Lake Lane Lodge Park Place School Street Tower".split()
#: Words that make the names after them those of places.
BEFORE_PLACES = "Cape Fort Lake Mount Point Port Saint Sankt San Santa Santo São St".split()
#: Syllables from which family names are put together, so that there are enough of them.
SYLLABLES = {
    "latin": "ba ber bor dal den dor fal fen gar hal hol kar kel lan len lin mar mel mor nel nor pal ran rel ron sal sel tan tor val ver wen".split(),
    "cyrillic": "ба бер бор вал вел гор дал дол ел зар кал кор лев лан мал мир мор нев нор пал пет ран рог сал сев сок тар тон фед чер юр яр".split(),
}
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Mme Madame Mademoiselle Sra Señora Señorita Doña Signora госпожа г-жа".split(),
    "m": "Mr Mister Sir Herr Herrn Monsieur Sr Señor Don Signor господин г-н".split(),
    "any": "Dr Doctor Prof Professor Доктор Профессор".split(),
}

_UPPER, _LOWER = r"[A-ZÀ-ÖØ-ÞА-ЯЁ]", r"[a-zß-öø-ÿа-яё]"
_PART = rf"{_UPPER}{_LOWER}+(?:[-’']{_UPPER}{_LOWER}+)?"
_INITIALS = rf"(?:{_UPPER}\. ?)*"


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(sorted(map(re.escape, words), key=len, reverse=True))})"


_TITLED = re.compile(rf"(?P<title>{_any_of(sum(TITLES.values(), []))})\.? (?:{_any_of(TITLES['any'])}\.? )*{_INITIALS}(?P<name>{_PART}(?: {_INITIALS}{_PART}){{0,2}})")
_UNTITLED = re.compile(
    rf"(?P<name>{_any_of(GENDER)}(?:[ -]{_any_of(GENDER)}(?= ))* {_INITIALS}(?:(?:von|van|de|der|den|di|da|del|dos|zu) )*(?!{_any_of({*NO_FAMILY, *PLACES}.difference(PLACES_AND_FAMILIES))}(?!\w)){_PART})(?!\w)"
)
_NAME_PART = re.compile(_PART)
_PLACE = re.compile(rf"(?:[ -]{_UPPER}{_LOWER}+)?[ -]{_any_of(PLACES)}(?!\w)")
_BEFORE_PLACE = re.compile(rf"(?<!\w){_any_of(BEFORE_PLACES)}\.?[ -]\Z")
_CAPITALISED = re.compile(rf"{_UPPER}{_LOWER}+(?=[ -])")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NUMBERED = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w+%-][\w.+%-]*@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![\w-])(?:[0-9a-fA-F]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_\w{36,}+|sk-[\w-]{20,}+|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)(?![\w-]))"
    r"|(?P<password>(?i:(?<=password: )|(?<=password=)|(?<=passwort: )|(?<=passwd=)|(?<=pwd=))(?=\S*\d)[^\s,;&'\"]{6,})"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    rf"|(?P<ip>(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"
    r"|(?<![\w:])(?=[a-fA-F:]*\d)(?=[0-9a-fA-F:]*::|(?:[0-9a-fA-F]{1,4}:){7})[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){1,7}(?![\w:]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?![\w-]|\.\d))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
    r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}(?:[ -]?\d{2,4}){1,2})(?!\w|[.-]\d))"
)
_BETWEEN = r"\(0\)|[ .()-]"
_SEPARATORS = re.compile(_BETWEEN)
_FORM = re.compile(rf"{_BETWEEN}|(.)")
#: Country codes, none of which begins another one.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
_DIGIT_OR_AT = re.compile(r"[0-9@]+")
_GAP = re.compile(r"\s")
#: No value has so many characters without a digit or an at sign between them, but for those within one word.
REACH = 100
#: Shorter numbers after a plus sign are no phone numbers.
PHONE_DIGITS = 7
#: After so many refused draws a surrogate gets one more character, so that a free one always exists.
REFUSED = 8


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text that digits or at signs stand in, from white space to white space."""
    start = end = -1
    for m in _DIGIT_OR_AT.finditer(text):
        if m.end() <= end:
            continue
        low = max(text.rfind(" ", 0, max(0, m.start() - REACH)), text.rfind("\n", 0, max(0, m.start() - REACH))) + 1
        if low > end >= 0:
            yield start, end
            start = low
        elif end < 0:
            start = low
        after = _GAP.search(text, m.end() + REACH)
        end = after.start() if after else len(text)
    if end >= 0:
        yield start, end


def _is_address(value: str) -> bool:
    try:
        return bool(ip_address(value))
    except ValueError:
        return False


def _digit_sum(number: str) -> int:
    """The sum modulo 10 that is 0 for a valid card number: every second digit from the right counts double."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def _account_check(iban: str) -> str:
    """The two check digits of an account number."""
    plain = iban.replace(" ", "")
    return f"{98 - int(''.join(str(int(c, 36)) for c in plain[4:] + plain[:2] + '00')) % 97:02d}"


def _names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """All mentions of the first and family names that stand in ``text`` after a title or as a known first name and a family name."""
    kinds: dict[str, str] = {}
    known_first = (_UNTITLED.match(text, m.start()) for m in _CAPITALISED.finditer(text) if m[0] in GENDER)
    for m in (*_TITLED.finditer(text), *known_first):
        if not m or m.start() and text[m.start() - 1].isalnum():
            continue
        if "title" not in m.groupdict() and (_PLACE.match(text, m.end()) or _BEFORE_PLACE.search(text, max(0, m.start() - 10), m.start())):
            continue
        *first, family = _NAME_PART.findall(m["name"])
        kinds.setdefault(family, "family")
        title = m.groupdict().get("title")
        for name in first:
            known = GENDER.get(name.partition("-")[0], "m")
            kinds.setdefault(name, "first-" + next((g for g in "fm" if title in TITLES[g]), known))
    if kinds:
        for m in re.finditer(rf"(?<!\w){_any_of(kinds)}(?!\w)", text):
            yield *m.span(), kinds[m[0]], m[0]


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the personal data in ``text``; the kind of a first name includes its gender."""
    text = text or ""
    out = [
        (*m.span(), m.lastgroup, m[0])
        for a, b in _stretches(text)
        for m in _NUMBERED.finditer(text, a, b)
        if (not m["ip"] or _is_address(m[0])) and (not m["card"] or m[0][0] in "23456" and _digit_sum(m[0]) == 0)
        and (not m["phone"] or sum(map(str.isdigit, m[0])) >= PHONE_DIGITS)
    ]
    out += _names(text)
    apart, end = [], 0
    for e in sorted(out, key=lambda e: (e[0], -e[1])):
        if e[0] >= end:
            apart.append(e)
            end = e[1]
    return apart


def identity(kind: str, value: str) -> str:
    """What all ways to write a value have in common, written as a value of its kind."""
    if kind in ("phone", "card", "ssn", "iban"):
        plain = _SEPARATORS.sub("", value)
        return f"+1{plain}" if kind == "phone" and plain[0] != "+" else plain
    return value.lower() if kind in ("email", "ip") or kind == "secret" and re.fullmatch("[0-9a-fA-F]+", value) else value


class _Draw:
    """Numbers that follow from a key, a kind, a value and how many draws were refused."""

    def __init__(self, key: bytes, kind: str, value: str, turn: int):
        seed = hmac.new(key, f"{kind}\0{turn}\0{value}".encode(), hashlib.sha256).digest()
        self.rest = int.from_bytes(hashlib.shake_256(seed).digest(32 + 2 * len(value) + turn), "big")

    def below(self, n: int) -> int:
        self.rest, out = divmod(self.rest, n)
        return out


def surrogate(key: bytes, kind: str, value: str, turn: int = 0) -> str:
    """The replacement of ``value`` in its form; another ``turn`` gives another one, and late turns longer ones."""
    made = _drawn(key, kind, identity(kind, value), turn)
    if kind in ("phone", "card", "ssn", "iban"):
        rest = iter(made[2:] if kind == "phone" and value[0] != "+" else made)
        return _FORM.sub(lambda m: next(rest) if m[1] else m[0], value) + "".join(rest)
    return made.upper() if kind in ("secret", "ip") and value.isupper() else made


def _drawn(key: bytes, kind: str, value: str, turn: int) -> str:
    """The replacement of an identity."""
    draw, longer = _Draw(key, kind, value, turn), turn // REFUSED
    script = "cyrillic" if re.search("[А-яЁё]", value) else "latin"
    if kind.startswith("first"):
        first = FIRST[script, kind[-1]]
        return "-".join(first[draw.below(len(first))] for _ in range(turn + 1))
    if kind == "family":
        return "".join(SYLLABLES[script][draw.below(32)] for _ in range(4 + longer)).capitalize()
    if kind == "email":
        user = value.partition("@")[0]
        return "".join("abcdefghijklmnopqrstuvwxyz"[draw.below(26)] for _ in range(max(10, min(len(user), 24)) + longer)) + "@example.org"
    if kind == "ip" and "." in value and longer:
        return ":".join(f"{draw.below(65536):x}" for _ in range(8))
    if kind == "ip" and "." in value:
        return ".".join(str(draw.below(254) + 1) for _ in range(4))
    out = []
    hexadecimal = kind in ("secret", "ip") and not re.search("[^0-9a-f:]", value)
    kept = _COUNTRY.match(value).end() + value.startswith("+10") if kind == "phone" else {"iban": 2, "card": 1}.get(kind, 0)
    for i, c in enumerate(value + "0" * longer):
        if i < kept:
            out.append(c)  # the country or a leading zero of a phone number or account, or the network of a card
        elif hexadecimal and c != ":":
            out.append("0123456789abcdef"[draw.below(16)])
        elif c.isdigit():
            out.append(str(draw.below(10)))
        elif c.isascii() and c.isalpha():
            out.append(chr((65 if c.isupper() else 97) + draw.below(26)))
        else:
            out.append(c)
    made = "".join(out)
    if kind == "card":
        return made[:-1] + str(-_digit_sum(made[:-1] + "0") % 10)
    return made[:2] + _account_check(made) + made[4:] if kind == "iban" else made


def find_entities(docs: DataFrame) -> DataFrame:
    """Each different value in the texts, as its identity: kind, value and mentions."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, identity(k, v)) for t in batch.column(0).to_pylist() for _, _, k, v in entities(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["kind", "value"])

    return (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(found, "kind string, value string")
        .groupBy("kind", "value")
        .agg(F.count("*").alias("mentions"))
    )


def distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each row of ``values`` (kind, value; distinct identities): kind, value, surrogate and turn.

    No two values of a kind share a surrogate, and none is a real value of its kind.
    First names are too few for the latter: theirs differ from the name that they replace.
    """

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [surrogate(key, *r) for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.string())], ["kind", "value", "turn", "surrogate"])

    columns = "kind string, value string, turn int, surrogate string"
    real = stored(values.select("kind", "value"), "values")
    done = stored(real.withColumn("turn", F.lit(0)).mapInArrow(drawn, columns), "surrogates")
    real_value = F.when(F.col("kind").startswith("first"), F.col("surrogate") == F.col("value")).otherwise(F.col("real").isNotNull())
    while True:
        taken = real.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        first = Window.partitionBy("kind", "surrogate").orderBy("turn", "value")
        judged = done.join(taken, ["kind", "surrogate"], "left").withColumn("again", real_value | (F.row_number().over(first) > 1))
        judged = stored(judged.select("kind", "value", "turn", "surrogate", "again"), "surrogates")
        if judged.where("again").isEmpty():
            return judged.select("kind", "value", "surrogate", "turn")
        again = judged.where("again").select("kind", "value", (F.col("turn") + 1).alias("turn")).mapInArrow(drawn, columns)
        done = judged.where("not again").select("kind", "value", "turn", "surrogate").union(again)


def _replaced(text: str | None, key: bytes, turns: dict[tuple[str, str], int]) -> str | None:
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind, value in entities(text):
        out += text[at:start], surrogate(key, kind, value, turns.get((kind, identity(kind, value)), 0))
        at = end
    return "".join(out) + text[at:]


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all rows and other columns stay.

    A surrogate follows from the key alone unless its first draw was refused; only
    texts with such a value are joined with the number of their draw. Null texts
    stay null, and a ``text`` that is no string is cast to one.
    """
    if not key:
        raise ValueError("a key is needed")

    @F.pandas_udf("string")
    def first_draws(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _replaced(t, key, {}))

    @F.pandas_udf("string")
    def later_draws(texts: pd.Series, refused: pd.Series) -> pd.Series:
        turns = [{(k, v): int(n) for k, v, n in json.loads(r)} if r else {} for r in refused]
        return pd.Series([_replaced(t, key, n) for t, n in zip(texts, turns, strict=True)], dtype=object)

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "value": v} for k, v in {(k, identity(k, v)) for _, _, k, v in entities(t)}])

    text = F.col("text").cast("string")
    key_column, turns_column = (f"{name}_{'_'.join(docs.columns)}" for name in ("text", "turns"))  # no column has such a name
    refused = stored(distinct_surrogates(find_entities(docs), key).where("turn > 0").select("kind", "value", "turn"), "refused")
    if refused.isEmpty():
        return docs.withColumn("text", first_draws(text))
    small = F.broadcast if refused.count() <= BROADCAST_VALUES else lambda df: df
    mentions = docs.select(F.sha2(text, 256).alias(key_column), F.explode(values(text)).alias("e")).select(key_column, "e.*").distinct()
    turn = F.to_json(F.array(F.col("kind"), F.col("value"), F.col("turn").cast("string")))
    of_text = mentions.join(small(refused), ["kind", "value"]).groupBy(key_column).agg(
        F.concat(F.lit("["), F.array_join(F.collect_list(turn), ","), F.lit("]")).alias(turns_column)
    )
    of_text = stored(of_text, "refused")
    small = F.broadcast if of_text.count() <= BROADCAST_VALUES else lambda df: df
    joined = docs.withColumn(key_column, F.sha2(text, 256)).join(small(of_text), key_column, "left")
    return joined.withColumn("text", later_draws(text, F.col(turns_column))).select(docs.columns)
