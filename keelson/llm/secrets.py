"""Find passwords, tokens and keys in documents.

Three patterns find secrets by their form.  Beyond them, values that stand
where a credential would ("pwd: ...", "passphrase is ...") are reported if they
would be hard to guess.  How hard is the cheapest way to write the value as a
row of common words, dates, repeats, keyboard walks and brute-force stretches.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
#: Places where a credential stands that the first pattern does not know.
_CONTEXT = re.compile(
    rb"\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[ _-]?key|bearer)"
    rb"[\"']?(?:\x20*[:=]\x20*|\x20+is:\x20*|\x20+(?P<said>is)\x20+)"
    rb"(?:\"((?:[^\"\\\r\n]|\\.)++)\"|'((?:[^'\\\r\n]|\\.)++)'|(?P<bare>[^\s\"'<>]++))",
    re.IGNORECASE,
)
#: What may follow "the secret is" in ordinary prose: one word, or words joined by hyphens.
_PROSE = re.compile(r"[^\W\d_]?[^\W\d_A-Z]*(?:[-\u2019'][^\W\d_A-Z]+)*")
_CONTEXT_HINT = re.compile(rb"pass|pwd|secret|token|credential|key|bearer", re.IGNORECASE)

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password love admin welcome monkey dragon master hello sunshine princess shadow michael "
    "football baseball letmein login secret access flower summer winter spring autumn freedom whatever "
    "trustno qazwsx hunter batman superman starwars computer internet service test guest root user "
    "default changeme example sample demo temp pass word key token the and for you with from this that "
    "your have will home phone email house happy lucky family friend money angel star blue green red "
    "black white silver gold orange purple apple banana cheese cookie pepper ginger chocolate tiger lion "
    "eagle falcon horse river mountain ocean island london paris berlin madrid america europe january february "
    "march april june july august september october november december monday friday sunday "
    "required optional unknown undefined disabled enabled invalid missing expired hidden redacted removed placeholder "
    "string value number object boolean integer function variable parameter argument property attribute element "
    "authentication authorization authenticated authorized unauthorized certificate encryption encrypted decrypted "
    "signature security secure private public personal protected permission credential credentials account username "
    "identity identifier session request response header content document message address database server client "
    "network system application software hardware program process project product production development environment "
    "configuration configure settings option options version update upgrade download upload install register "
    "registration subscription subscribe generate generated generator random return returned returns received provided "
    "provide provider available unavailable necessary important different following previous current original "
    "temporary permanent automatic automatically manual manually according something anything everything nothing "
    "someone anyone everyone somewhere between because before after without within through during against another "
    "other others about above below under over again always never often sometimes usually probably certainly "
    "should would could cannot must shall might please enter your type choose select remember forgotten forget "
    "change changed create created delete deleted contact support information knowledge understanding understand "
    "education experience discipline patience practice preparation persistence perseverance consistency hard work "
    "success successful failure happiness confidence communication cooperation organization government management "
    "community university international national company business industry market economic political social "
    "history science technology research language literature character characters letters digits symbols words "
    "sentence phrase question answer problem solution example examples reason result results special simple complete "
    "completely strong weak long short small large great good better best right wrong first second third last next "
    "time year years month week today tomorrow yesterday morning evening night people person children woman man world "
    "country city street school student teacher book story music movie picture water fire earth wind light dark "
    "heart mind body hand head face life death truth beauty nature garden forest animal bird fish food bread "
    "coffee sugar salt not are was were has had been being can may will who what when where which why how all any "
    "each every some many much more most less least few own same such than then there here these those they them "
    "their she her him his its our out off into onto upon only very just also even still yet see look find give take "
    "make made keep let put set get got use used using need needed want ask tell say said know think feel try call "
    "ing ed er est ly ness ment tion sion able ible less ful ous ive ity ism ist ize ized"
).split()
_RANK = {word: i + 1 for i, word in enumerate(dict.fromkeys(COMMON_WORDS))}
_LONGEST = max(map(len, COMMON_WORDS))
_LEET = str.maketrans("4@301!5$7", "aaeoiisst")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz",
         "1qaz2wsx3edc4rfv5tgb6yhn7ujm8ik9ol0p")
_NEXT = {pair for row in _ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0\d|1[0-2])[-/.]?(?:[0-2]\d|3[01]))?|(?:[0-2]\d|3[01])[-/.]?(?:0\d|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")
_CLASS_SIZE = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))


def log10_guesses(value: str) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs.

    A segment is a common word (its rank, doubled for each kind of disguise), a
    date, one character repeated, a walk along keyboard or alphabet, or a
    brute-force stretch (the size of each character's class).  Each further
    segment costs a factor of two, for not knowing where it starts.
    """
    n = len(value)
    lower = value.lower()
    plain = lower.translate(_LEET)
    per_char = [log10(next((size for test, size in _CLASS_SIZE if test(c)), 33)) for c in value]
    best = [0.0] + [float("inf")] * n
    repeat = walk = 0  # where the repeat and the walk that hold the current character start
    for i in range(n):
        if i and value[i] != value[i - 1]:
            repeat = i
        if i and (lower[i - 1], lower[i]) not in _NEXT:
            walk = i
        here = best[i] + (log10(2) if i else 0.0)
        best[i + 1] = min(best[i + 1], best[i] + per_char[i])
        for j in range(i + 2, min(n, i + _LONGEST) + 1):
            if rank := _RANK.get(plain[i:j]):
                disguises = (value[i:j] != lower[i:j]) + (lower[i:j] != plain[i:j])
                best[j] = min(best[j], here + log10(rank + 1) + disguises * log10(2))
        for m in (_DATE.match(value, i),):
            if m:
                best[m.end()] = min(best[m.end()], here + log10(365.0 * 100))
        # Only a word or date that ends inside a repeat or walk makes a later start worth trying.
        j = i + 1 if i - repeat <= _LONGEST else n
        while j < n and value[j] == value[i]:
            j += 1
            if j - i >= 3:
                best[j] = min(best[j], here + per_char[i] + log10(j - i))
        j = i + 1 if i - walk <= _LONGEST else n
        while j < n and (lower[j - 1], lower[j]) in _NEXT:
            j += 1
            if j - i >= 3:
                best[j] = min(best[j], here + log10(len(_ROWS) * 20.0 * (j - i)))
    return best[n]


def _spans(text: bytes, min_log10: float) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, log10 guesses) in bytes, by start and kind."""
    found = [("assign", *m.span(), log10_guesses(m[2].decode())) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    if _CONTEXT_HINT.search(text):
        known = sorted(x[1:3] for x in found)
        starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            value = text[start:end].rstrip(b".,;:!?)")
            end = start + len(value)
            before = bisect_right(starts, start)
            if before and reach[before - 1] >= end:
                continue
            word = value.decode(errors="replace")
            if m["said"] and m["bare"] and _PROSE.fullmatch(word):
                continue
            guesses = log10_guesses(word)
            if guesses >= min_log10:
                found.append(("guess", start, end, guesses))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, "guess"))}
    return sorted(found, key=lambda x: (x[1], order[x[0]]))


def find_secrets(docs: DataFrame, text: str = "text", min_log10: float = 10.0) -> DataFrame:
    """``docs`` with an array column ``secrets`` of (kind, start, end, log10_guesses).

    Spans are in characters, end exclusive, by start and kind: ``assign`` (a
    keyword given a value of six or more characters), ``access`` (cloud access
    key ids), ``hex`` (24 or more lower-case hexadecimal digits), and ``guess``:
    a value in a credential's place that takes 10^``min_log10`` guesses or more
    and that no other span covers as a whole.  It ends at a space, or, in
    quotes, at the closing quote on the same line.  A single word of prose, as in
    "the secret is patience", is none.  Null or empty texts have none.  A column of ``docs`` already named ``secrets`` is replaced.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, log10_guesses: double>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for body in texts:
                found = _spans(body, min_log10) if body else []
                if found and not body.isascii():
                    points = np.r_[0, np.cumsum((np.frombuffer(body, np.uint8) & 0xC0) != 0x80)]
                    found = [(kind, int(points[a]), int(points[b]), cost) for kind, a, b, cost in found]
                out.append([dict(zip(("kind", "start", "end", "log10_guesses"), x, strict=True)) for x in found])
            yield pd.Series(out, dtype=object)

    return docs.withColumn("secrets", spans(F.col(text).cast("binary")))


def spans_text(spans: Column) -> Column:
    """Spans as one string: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
