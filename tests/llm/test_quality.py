"""Text statistics against plain Python, and limits that follow the groups."""

import re
from collections import Counter

from framewatch.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark, made_up_texts):
    texts = made_up_texts + ["a b c a b c", "a b\n\na b\n \na\r\na", "a a a a", "#*$%&|<> x", "a b a b a", " lead trail "]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, stats string")
    got = quality.text_statistics(docs).orderBy("doc_id").collect()
    assert [tuple(r.stats)[:5] for r in got] == [plain(t) for t in texts]


def test_limits_follow_language_and_source(spark):
    word = lambda i, j: f"w{i * 7 + j * 13 % 997}x"
    usual = lambda i, sign: " ".join(word(i, j) + sign * (j % 2) for j in range(80))
    rows = [(i, usual(i, ""), "en", "news") for i in range(320)] + [(i, usual(i, "#"), "en", "code") for i in range(320, 640)]
    rows += [(1000, usual(5, "#"), "en", "news"), (1001, usual(6, ""), "en", None), (1002, usual(7, "#" * 9), None, None), (1003, None, None, None)]
    rows += [(1004, "too short", "en", "news"), (1005, "same words again " * 40, "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(docs).collect()}
    assert len(got) == len(rows) and all(got[i] == (False, True) for i in range(320))
    assert got[1000] == (False, False) and got[1001] == (False, True) and got[1002] == (False, False)
    assert got[1003] == got[1004] == got[1005] == (True, False)
    assert quality.judge(docs.limit(0)).count() == 0


def test_short_texts_and_scattered_groups(spark):
    line = lambda i, n: " ".join(f"w{i * 7 + j * 13}x" for j in range(n))
    rows = [(i, line(i, 80), "en", "news") for i in range(320)]
    rows += [(i, " ".join(f"{w}#" if j % 10 < i % 5 else w for j, w in enumerate(line(i, 80).split())), "en", "wiki") for i in range(400, 720)]
    rows += [(1000, "\n".join([line(1, 12), line(1000, 50), line(1, 12)]), "en", "news")]
    marked = line(2, 60).replace("x", "x#")
    rows += [(1001, marked, "en", "news"), (1002, marked, "en", "wiki"), (1003, line(3, 60).replace("x", "####"), "en", "wiki")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert all(kept[r[0]] for r in rows[:640])
    assert (kept[1000], kept[1001], kept[1002], kept[1003]) == (True, False, True, False)
