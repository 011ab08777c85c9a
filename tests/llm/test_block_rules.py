"""Test both block classification passes against a Python reference on random synthetic pages."""

import random
from typing import NamedTuple

import pytest

from demandlens.llm.main_text import BlockRules, extract_main_text

RULES = BlockRules()


class Block(NamedTuple):
    words: list[str]
    linked: int
    tag: str

    @classmethod
    def drawn(cls, rng: random.Random) -> "Block":
        stopword_prob = rng.choice((0, 0.15, 0.4))
        num_words = rng.choice((2, 14, 25, 45, 70))
        words = [
            "the" if rng.random() < stopword_prob else f"w{rng.randrange(999)}"
            for _ in range(num_words)
        ]
        num_link_words = rng.randrange(num_words + 1) if rng.random() < 0.4 else 0
        return cls(words, num_link_words, "h2" if rng.random() < 0.15 else "p")

    def html(self) -> str:
        link_text = " ".join(self.words[: self.linked])
        plain_text = " ".join(self.words[self.linked :])
        return f'<{self.tag}><a href="x">{link_text}</a> {plain_text}</{self.tag}>'

    def label(self, in_article: bool) -> str:
        length = len(" ".join(self.words))
        stopword_density = self.words.count("the") / len(self.words)
        link_density = sum(len(word) + 1 for word in self.words[: self.linked]) / (
            length + 1
        )
        if link_density > (
            RULES.max_link_density_in_article if in_article else RULES.max_link_density
        ):
            return "bad"
        if self.tag == "h2":
            return "heading"
        if length >= RULES.long_length and stopword_density >= RULES.high_stop_density:
            return "good"
        if length >= RULES.short_length and stopword_density >= RULES.low_stop_density:
            return "nearly"
        return "short" if in_article or length < RULES.short_length else "bad"


def reference_main_text(page: list[Block], in_article: bool) -> str:
    labels = ["edge", *(block.label(in_article) for block in page), "edge"]
    if "good" not in labels:
        labels = ["good" if label == "nearly" else label for label in labels]
    resolved_indices = [
        i for i, label in enumerate(labels) if label in ("good", "bad", "edge")
    ]

    def should_keep(i: int) -> bool:
        if i in resolved_indices:
            return labels[i] == "good"
        left = max(j for j in resolved_indices if j < i)
        right = min(j for j in resolved_indices if j > i)
        if in_article:
            return labels[i] == "nearly" or not labels[left] == labels[right] == "bad"
        if labels[left] == "good":
            return labels[right] == "good" or "nearly" in labels[i:right]
        return labels[right] == "good" and bool(
            {"nearly", "heading"} & {*labels[left : i + 1]}
        )

    return "\n\n".join(
        " ".join(block.words) for i, block in enumerate(page, 1) if should_keep(i)
    )


@pytest.mark.parametrize("wrapper", ["body", "article"])
def test_matches_reference_on_random_pages(spark, wrapper):
    rng = random.Random(0)
    pages = [[Block.drawn(rng) for _ in range(rng.randrange(12))] for _ in range(600)]
    rows = enumerate(
        f"<{wrapper}>{''.join(map(Block.html, page))}</{wrapper}>" for page in pages
    )
    result_df = extract_main_text(
        spark.createDataFrame(list(rows), "page_id int, html string")
    )
    expected = [reference_main_text(page, wrapper == "article") for page in pages]
    assert [row.text for row in sorted(result_df.collect())] == expected
