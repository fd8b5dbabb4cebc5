"""Word statistics against a plain loop, and the removal of boilerplate lines."""

import re

from playlog.llm.quality import line_frequency_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_statistics_match_a_plain_loop(documents, odd_docs):
    for docs in (documents, odd_docs):
        expected = sorted((r.doc_id, *plain(r.text)) for r in docs.collect())
        got = line_frequency_rules(docs).collect()
        assert sorted((r.doc_id, *(r[c] for c in STATS)) for r in got) == expected
        for r in got:
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_shared_lines_are_removed_and_depleted_documents_rejected(spark):
    menu = "\n".join(f"Menu entry number {i} of this site" for i in range(5))
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(30))
    rows = [(i, f"{menu}\n{own(i)} {own(i + 100)}", "site") for i in range(10)]
    rows += [(20 + i, f"{menu.upper()}\nonly {i}", "site") for i in range(3)]
    rows += [(30, menu + "\nthe same lines at another host are its own", "other")]
    rows += [(40 + i, own(7), "site") for i in range(30)]  # exact copies count once
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_frequency_rules(docs, max_texts=5, max_text_share=0.1).collect()}
    assert all(got[i].kept and got[i].boilerplate_words == 35 for i in range(10))
    assert not any(got[20 + i].kept for i in range(3))
    assert got[30].kept and got[30].boilerplate_words == 0
    assert all(got[40 + i].kept for i in range(30))


def test_long_lines_are_judged_alike_in_large_and_small_sources(spark):
    """A licence line in 25 texts is removed whatever the size of its source; a short line needs its share as well."""
    rows = []
    for source, n in (("small", 100), ("large", 2000)):
        for i in range(n):
            own = " ".join(f"{source}{i}x{j}" for j in range(30))
            rows.append((len(rows), own + ("\nAll text under the same licence\nRead more" if i < 25 else ""), source))
    got = line_frequency_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    removed = {r.doc_id: r.boilerplate_words for r in got if r.boilerplate_words}
    assert removed == {**dict.fromkeys(range(25), 8), **dict.fromkeys(range(100, 125), 6)}


def test_boilerplate_lines_leave_the_text(spark):
    """The text comes back without them, its other lines as they were; null texts and ids stay null."""
    a, b = "All text under the same licence", "Read more of our many articles"
    shapes = [
        ("{a}\n{own}\n{b}", "{own}"),
        ("{own}\n\n{a}\n {b} \n", "{own}\n\n"),
        ("\n{a}\n{own}\n{a}\nend {own}", "\n{own}\nend {own}"),
        ("{own}\n{a}\n{b}", "{own}"),
        ("{a}\n{b}", ""),
        ("{own}", "{own}"),
    ]
    rows, want = [], {}
    for i in range(60):
        own = " ".join(f"é{i}x{j}" for j in range(25))
        text, rest = (s.format(a=a.upper() if i % 2 else a, b=b, own=own) for s in shapes[i % 6])
        rows.append((i, text, "site"))
        want[i] = rest
    rows += [(None, f"only here\n{a}", "site"), (60, None, "site")]
    want.update({None: "only here", 60: None})
    got = line_frequency_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(rows)
    assert all(r.n_words - r.boilerplate_words == len((want[r.doc_id] or "").split()) for r in got)


def test_no_rows(no_docs):
    assert line_frequency_rules(no_docs).collect() == []
