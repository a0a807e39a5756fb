"""Spelling groups against brute force over every possible edit."""

from __future__ import annotations

import random

from tablewright.llm.spelling_variants import count_words, letter_runs, spelling_variants

LETTERS = "abcé"


def one_edit(word: str) -> set[str]:
    changed = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for letter in LETTERS:
        changed |= {word[:i] + letter + word[i:] for i in range(len(word) + 1)}
        changed |= {word[:i] + letter + word[i + 1 :] for i in range(len(word))}
    return changed - {word}


def expected_variants(counts: dict[str, int], times: int) -> set[tuple]:
    near = {word: [other for other in one_edit(word) if other in counts] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    pick = random.Random(4)
    counts = {"".join(pick.choices(LETTERS, k=pick.randint(1, 6))): pick.choice([1, 2, 7, 40]) for _ in range(400)}
    # Runs of one letter, where an added letter fits in many places, and words too long for the trie.
    counts |= {"a" * n: 3**n for n in range(1, 9)}
    long_word = "".join(pick.choices(LETTERS, k=150))
    for length in (61, 62, 63, 64, 65, 66, 150):
        word = long_word[:length]
        counts |= {word: 100, word[:5] + word[6:]: 10, word[:-9] + word[-8:]: 9, "b" + word: 8}
        counts[word[: length // 2] + "é" + word[length // 2 + 1 :]] = 7
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = [tuple(row) for row in spelling_variants(table, times=3).collect()]
    assert len(found) == len(counts)
    assert set(found) == expected_variants(counts, 3)


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame(
        [(1, "École ÉCOLE école×2 naïve_naïve", "old"), (2, None, None), (3, "", None), (4, "école " * 4000, None)],
        "doc_id long, text string, word string",
    )
    words = letter_runs(docs)
    assert words.columns == ["doc_id", "word"]
    found = {tuple(row) for row in count_words(words, least_letters=5, least_count=1).collect()}
    # Only A-Z change case; the multiplication sign lies within the range of letters.
    assert found == {("École", 2), ("école×", 1), ("naïve", 2), ("école", 4000)}


def test_no_words_and_null_words(spark):
    none = spark.createDataFrame([(None, 5)], "word string, n long")
    assert spelling_variants(none).isEmpty()
    assert spelling_variants(none.limit(0)).isEmpty()
