"""Replace personal data by surrogates of the same kind and format.

A keyed hash turns each detected entity into another of its kind: an e-mail
address into an e-mail address, a man's name into a man's name of the same
script. One table holds every distinct entity of the corpus with its
surrogate. There, surrogates that collide with each other or with a real
entity are drawn again. So equal entities stay equal everywhere, and
different ones stay different.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from itertools import count as count_up

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus, settled

KEY_CONF = "spark.storelens.surrogate.key"
BROADCAST_ROWS = 100_000  # texts with entities whose replacements may be sent to every task

# Given names by title, and family names, per script.
NAMES = {
    "latin": {"m": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noah Oscar Paul Simon Thomas Victor".split(),
              "f": "Anna Berta Clara Diana Emma Flora Greta Hanna Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Vera".split(),
              "family": "Abel Brandt Castell Dorn Ellis Ferrer Garnier Holm Ibsen Jansen Keller Lindt Moreau Norden Ortega Perrin Quint Rossi Sander Torres Urban Vidal Weber Zeller".split()},
    "cyrillic": {"m": "Антон Борис Виктор Глеб Егор Иван Олег Павел Роман Семён".split(),
                 "f": "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
                 "family": "Беленко Гнатюк Дорош Коваль Лысенко Мельник Остапчук Савченко Ткач Шевчук".split()},
}
_MEN, _WOMEN = r"Mr|Herr|Sr|Monsieur|Г-н", r"Mrs|Ms|Frau|Sra|Madame|Mme|Г-жа"
_DEGREES = r"(?:(?:Prof|Professor|Dr|Doktor|Dipl|Ing|med|phil|jur|rer|nat)\b\.?[ \xa0-])*"

# A name is made of initials and capitalised words (O'Brien, d'Arc), with particles before them.
_LETTER = r"[^\W\d_]"
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x2000)) if c.isupper()) + "]"
_PART = (rf"(?<!{_LETTER})(?:{_CAPITAL}\.|(?!(?:I|{_MEN}|{_WOMEN})\b)"
         rf"(?:{_CAPITAL}['’]{_LETTER}{{2,}}|(?:{_LETTER}{{1,2}}['’])?{_CAPITAL}{_LETTER}*)(?:['’]{_CAPITAL}{_LETTER}*)*)")
_PARTICLES = (r"(?:(?:van|von|vom|zu|zum|zur|der|den|dem|de|del|della|dei|di|da|do|dos|das|du|des|la|las|le|les|los|el|al"
              r"|bin|bint|ibn|ben|ter|ten|te|af|av|y|фон|ван|де)[ \xa0])*")
_NAME = rf"{_PARTICLES}{_PART}(?:(?:[ \xa0-]|(?<=\.)){_PARTICLES}{_PART})*"
PART, NAME = re.compile(_PART), re.compile(rf"(?<!\w){_NAME}")

# Phone, card and account numbers by their known forms. Dates, year ranges and amounts have none of them.
_IP = r"(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
_DATE = r"(?:\d{4}[ ./-]\d{1,2}[ ./-]\d{1,2}|\d{1,2}[ ./-]\d{1,2}[ ./-]\d{4})(?!\d)"
_YEAR = r"(?:1\d|20)\d\d"
_OTHER = rf"(?:{_IP}|{_DATE}|{_YEAR}[ .-]{_YEAR}(?!\d)|\d{{1,3}}(?:[ .]000)+(?!\d))"
_NEXT = rf"(?:[./-]?\d| (?!{_OTHER})\d)"  # one more digit
_NUMBER = "|".join([
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    rf"\+(?!{_OTHER})[1-9]\d{{0,2}}(?:[ .-]?\(\d{{1,5}}\)[ .-]?\d{_NEXT}{{3,11}}|{_NEXT}{{6,14}})",
    rf"00[1-9]{_NEXT}{{8,14}}",
    rf"(?:[18][ .-]?)?\(\d{{2,5}}\)[ .-]?(?!{_OTHER})\d{_NEXT}{{4,9}}",
    rf"(?!{_DATE})0[1-9]{_NEXT}{{7,10}}",                              # trunk prefix
    r"(?:[18][ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"(?:[78][ .-])?(?:\d{3}[ .-])?\d{3}[ .-]\d\d[ .-]\d\d(?:[ .-]?\d\d)?",
    r"\d\d[ .-]\d{3}[ .-]\d\d[ .-]\d\d",
    r"\d\d(?:[ .-]\d\d){3,4}",
    r"[2-9]\d\d[ .-](?:0\d|2[1-9]|[3-9]\d)\d\d(?<!00)",               # local, and no years
    r"[2-9]\d\d[2-9]\d{6}(?<!000000)|(?:[78]9|1[3-9])\d{9}(?<!000000)",  # phones without blanks
    rf"(?!{_YEAR}[ .-]{_YEAR})\d{{4}}(?:[ .-]\d{{4}}){{2,3}}(?:[ .-]\d{{1,4}}){{0,2}}",
    r"3\d{3}[ .-]\d{6}[ .-]\d{4,5}",
    r"\d{13,19}",
])
_LABEL = (r"\b(?i:tele(?:ph|f)one?|t[eé]l[eé](?:phone|fono)|phone|tel|fax|mobile?|m[oó]vil|cell|handy|rufnummer|account|acct|konto|kontonummer|kto"
          r"|cuenta|compte|card|karte|kartennummer|tarjeta|carte|телефон|тел|сч[её]т|карта)\b"
          r"[ .:#=]{1,3}(?:(?i:no|nr|number|nummer|is|ist|es|est|n°|№)[ .:#=]{1,3})?")

ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))"
    r"|(?P<secret>(?<!\w)(?=[0-9a-fA-F]*\d)[0-9a-fA-F]{32,}(?!\w))"
    rf"|(?<![\w.])(?<!\d[/-])(?P<number>(?:{_NUMBER})(?![\w]|[.-]\d))"
    rf"|{_LABEL}(?P<labelled>(?!{_DATE}|{_YEAR}-{_YEAR}(?!\d)|\d{{1,3}}(?:[ .]000)+(?!\d))\d{_NEXT}{{6,18}}(?!\w))"
    rf"|(?:\b(?:(?P<title_m>{_MEN})|(?P<title_f>{_WOMEN}))\b\.?[ \xa0]){_DEGREES}(?P<name>{_NAME})")
DIGITS = re.compile(r"(?<![\w.])\d(?:[ ./-]?\d){6,18}(?!\w)")
_MAYBE = rf"[0-9@]|{_MEN}|{_WOMEN}"  # no \b: Arrow knows only ASCII words


def find(text: str):
    """Start, end, kind and text of each entity, in order.

    Names need a title, which tells the gender. Numbers need a known form, or
    once in the text a word before them that says what they are.
    """
    found, labelled = [], set()
    for m in ENTITY.finditer(text):
        kind = m.lastgroup
        if kind == "name":
            kind = "name_m" if m["title_m"] else "name_f"
        elif kind == "labelled":
            kind = "number"
            labelled.add(m[m.lastgroup])
        found.append((m.start(m.lastgroup), m.end(m.lastgroup), kind, m[m.lastgroup]))
    if labelled:
        last, again = 0, []
        for start, end in [*(e[:2] for e in found), (len(text), len(text))]:
            again += [(*m.span(), "number", m[0]) for m in DIGITS.finditer(text, last, start) if m[0] in labelled]
            last = end
        found = sorted(found + again)
    return found


def _matching(parts: list[str], person: list[str]) -> list[int] | None:
    """Where the parts of a short form stand in the person's name; an initial fits a part that begins with it."""
    at, places = 0, []
    for part in parts:
        while at < len(person) and part != person[at] and not (part[1:] == "." and person[at][0] == part[0]):
            at += 1
        if at == len(person):
            return None
        places.append(at)
        at += 1
    return places


class _People:
    """The persons that a text names with a title, each under the fullest form."""

    def __init__(self, names: list[tuple[str, str]]):
        self.parts: dict[tuple[str, str], list[str]] = {}
        self._having: dict[tuple[str, str], list] = {}  # by kind (or any) and word
        self._recent: dict[tuple[str, str], tuple[str, str]] = {}
        split = {name: PART.findall(name[1]) for name in dict.fromkeys(names)}
        for name in sorted(split, key=lambda n: (-len(split[n]), -len(n[1]))):
            if self.who(split[name], name[0]) is None:
                self.parts[name] = split[name]
                for word in dict.fromkeys(split[name]):
                    for kind in (name[0], ""):
                        self._having.setdefault((kind, word), []).append(name)

    def who(self, parts: list[str], kind: str = "") -> tuple[tuple[str, str], list[int]] | None:
        """The person last mentioned whom the parts fit, or else the first, and the places of the parts."""
        keys = [(kind, p) for p in parts if p[1:] != "."] or [(kind, p) for p in parts]
        recent = [self._recent[k] for k in keys if k in self._recent]
        for name in [*recent, *min((self._having.get(k, []) for k in keys), key=len)]:
            places = _matching(parts, self.parts[name])
            if places is not None:
                return name, places
        return None

    def mentioned(self, name: tuple[str, str]) -> None:
        for word in self.parts[name]:
            self._recent[name[0], word] = self._recent["", word] = name

    def untitled(self, text: str, start: int, end: int):
        """Start, end and parts of what may be short forms without a title."""
        for m in NAME.finditer(text, start, end):
            run = []
            for part in PART.finditer(text, m.start(), m.end()):
                word, stop = part[0], part.end()
                if ("", word) not in self._having and word[-1] == "s" and ("", word[:-1]) in self._having:
                    word, stop = word[:-1], stop - 1  # genitive
                if word[1:] == "." or ("", word) in self._having:
                    run.append((part.start(), stop, word))
                else:
                    yield run
                    run = []
            yield run


def mentions(text: str):
    """Start, end, kind, value and places of all that is to be replaced, in order.

    ``places`` is None where the whole surrogate of the value goes. A short
    form of a titled name, such as the family name alone, has the name as its
    value, and the place of the name's part that stands there. Short forms
    count with and without a title, before and after the full name.
    """
    found = find(text)
    people = _People([e[2:] for e in found if e[2].startswith("name")])
    last = 0
    for start, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for run in people.untitled(text, last, start) if people.parts else ():
            if all(word[1:] == "." for *_, word in run):
                continue
            whole = people.who([word for *_, word in run])
            for i, (a, b, word) in enumerate(run):
                one = (whole[0], whole[1][i:i + 1]) if whole else None if word[1:] == "." else people.who([word])
                if one:
                    people.mentioned(one[0])
                    yield a, b, *one[0], one[1][0]
        last = end
        if kind.startswith("name"):
            if (kind, value) in people.parts:
                people.mentioned((kind, value))
                yield start, end, kind, value, None
            else:
                parts = list(PART.finditer(text, start, end))
                name, places = people.who([p[0] for p in parts], kind)
                people.mentioned(name)
                for part, place in zip(parts, places):
                    yield part.start(), part.end(), *name, place
        elif kind:
            yield start, end, kind, value, None


def part_of(new: str, value: str, place: int, initial: bool) -> str:
    """The part of the surrogate ``new`` that stands for the part of ``value`` at ``place``."""
    parts, spans = PART.findall(value), [m.span() for m in PART.finditer(new)]
    family, more = _family(parts), len(spans) - len(parts)  # the family name may have grown
    start = spans[place + (more if place > family else 0)][0]
    end = spans[place + (more if place >= family else 0)][1]
    return new[start] + "." if initial else new[start:end]


def _family(parts: list[str]) -> int:
    """The place of the family name: the last part that is no initial."""
    return max((i for i, p in enumerate(parts) if p[1:] != "."), default=len(parts) - 1)


class _Draw:
    """Numbers from a keyed hash of the entity."""

    def __init__(self, key: str, kind: str, value: str, draw: int):
        self._seed = hmac.new(key.encode(), f"{kind}\0{draw}\0{value}".encode(), hashlib.sha256).digest()
        self._n, self._pool = 0, 0

    def __call__(self, below: int) -> int:
        if self._pool < below << 16:
            self._n += 1
            self._pool = int.from_bytes(hashlib.sha256(self._seed + self._n.to_bytes(4, "big")).digest())
        self._pool, out = divmod(self._pool, below)
        return out

    def like(self, text: str, digits: str = "0123456789", letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
        return "".join(digits[self(len(digits))] if c.isdigit() else letters[self(len(letters))] if c.islower()
                       else letters[self(len(letters))].upper() if c.isalpha() else c for c in text)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: str, draw: int = 0) -> str:
    """Another entity of the same kind and format; later draws give others.

    From the fourth draw on, each has more to choose from than the one before,
    so that any number of entities find surrogates: longer names, hosts and numbers.
    """
    pick = _Draw(key, kind, value, draw)
    longer = max(0, draw - 2)
    if kind == "email":
        local = value.partition("@")[0]
        return f"{pick.like(local)}@mail{pick(10_000 * 10 ** longer)}.example.{('com', 'net', 'org')[pick(3)]}"
    if kind == "ip":
        return ".".join(str(1 + pick(254)) for _ in range(4))
    if kind == "secret":
        new = "".join("0123456789abcdef"[pick(16)] for _ in value)
        return new.upper() if value.isupper() else "".join(n.upper() if c.isupper() else n for n, c in zip(new, value))
    if kind == "number":
        country = re.match(r"\+\d{1,3}(?=[ .-])", value)
        head = country[0] if country else ""
        out = head + pick.like(value[len(head):] + "0" * (longer // 8))  # most find one of their own length
        digits = re.sub(r"\D", "", value)
        if not country and len(digits) >= 13 and _luhn(digits) == 0:  # card numbers keep a valid check digit
            own = re.sub(r"\D", "", out)
            out = next(x for x in (out[:-1] + str(d) for d in range(10)) if _luhn(own[:-1] + x[-1]) == 0)
        return out
    names = NAMES["cyrillic" if re.search("[а-яА-Я]", value) else "latin"]
    given, family = names[kind[-1]], names["family"]
    parts = PART.findall(value)
    at = _family(parts)
    new = [given[pick(len(given))][0] + "." if p[1:] == "." else (family if i == at else given)[pick(len(family if i == at else given))]
           for i, p in enumerate(parts)]
    new[at] += "".join("-" + family[pick(len(family))] for _ in range(longer))
    new = iter(new)
    return PART.sub(lambda _: next(new), value)


def _entities(documents: DataFrame) -> DataFrame:
    """``text_key, kind, value``: the distinct entities of each text."""
    def extract(batches):
        for batch in batches:
            maybe = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), _MAYBE), False))
            rows = [(k, *e) for k, t in zip(maybe.column("text_key").to_pylist(), maybe.column("text").to_pylist())
                    for e in {(kind, value) for _, _, kind, value, _ in mentions(t)}]
            keys, kinds, values = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                             names=["text_key", "kind", "value"])

    return documents.select("text_key", "text").mapInArrow(extract, "text_key long, kind string, value string").distinct()


def _drawn(entities: DataFrame, key: str, draw: int) -> DataFrame:
    def make(batches):
        for batch in batches:
            new = [surrogate(k, v, key, draw) for k, v in zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "surrogate"])

    return entities.select("kind", "value").mapInArrow(make, "kind string, value string, surrogate string")


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for the distinct entities, with no surrogate
    twice and none that is itself an entity of the corpus."""
    entities = settled(entities.select("kind", "value").distinct())
    done, rest = None, entities
    for draw in count_up():
        new = _drawn(rest, key, draw)
        new = new.join(entities.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "leftanti")
        if done is not None:
            new = new.join(done.select("surrogate"), "surrogate", "leftanti")
        first = new.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("e")) \
            .select("e.kind", "e.value", "surrogate")
        done = settled(first if done is None else done.unionByName(first))
        rest = settled(entities.join(done, ["kind", "value"], "leftanti"))
        if rest.isEmpty():
            return done


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_replaced`` added.

    E-mail and IP addresses, phone, card and account numbers, hexadecimal
    secrets and titled names are replaced; everything else stays as it is.
    Short forms of a titled name in the same text get the matching part of its
    surrogate, each part counting as one replacement.
    The same ``key`` gives the same surrogates for the same corpus. Null texts
    stay null with 0 replacements. An existing ``n_replaced`` is replaced.
    """
    documents = documents.drop("n_replaced", "text_key", "replacements").withColumn("text_key", F.xxhash64("text"))
    found = settled(_entities(documents))
    table = surrogate_table(found, key)
    per_text = settled(found.join(table, ["kind", "value"]).groupBy("text_key").agg(
        F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "value"), "surrogate"))).alias("replacements")))
    small = per_text.count() <= BROADCAST_ROWS
    joined = documents.join(F.broadcast(per_text) if small else per_text, "text_key", "left").drop("text_key")

    def rewrite(batches):
        for batch in batches:
            maps, at = batch.column("replacements"), batch.schema.get_field_index("text")
            texts, count = batch.column(at), [0] * len(batch)
            hit = pc.indices_nonzero(maps.is_valid()).to_pylist()
            if hit:
                texts = texts.to_pylist()
                for i in hit:
                    new, parts, last = dict(maps[i].as_py()), [], 0
                    for start, end, kind, value, place in mentions(texts[i]):
                        own = new[f"{kind}:{value}"]
                        if place is not None:
                            own = part_of(own, value, place, texts[i][start + 1:end] == ".")
                        parts += [texts[i][last:start], own]
                        last, count[i] = end, count[i] + 1
                    texts[i] = "".join(parts) + texts[i][last:]
                texts = pa.array(texts, batch.schema.field(at).type)
            out = batch.set_column(at, "text", texts).drop_columns(["replacements"])
            yield out.append_column("n_replaced", pa.array(count, pa.int32()))

    schema = joined.drop("replacements").select("*", F.lit(0).alias("n_replaced")).schema
    return joined.mapInArrow(rewrite, schema).select(*[c for c in documents.columns if c != "text_key"], "n_replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the session; set it, or surrogates can be recomputed by anyone."""
    return spark.conf.get(KEY_CONF, "storelens")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and the number of replacements."""
    return replace_personal_data(read_corpus(spark, folder), surrogate_key(spark))
