"""Formulas for size-matched target and background bigram models over a shared vocabulary.

Each model discounts every bigram count by one and redistributes that mass to its smoothed unigrams:

    P(word | context) = (kept(context, word) + spare(context) * P(word)) / (count(context) + 1)

Here ``kept`` is the discounted count and ``spare`` is the backoff mass.

A model trained on more text would score better from corpus size alone. The larger corpus therefore
uses its expected counts in a random sample the size of the smaller one, with no actual sampling.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import log2

# Each model's counts or losses are stored in a column named after the model.
MODEL_NAMES = ("target", "background")


class BigramModel(NamedTuple):
    """A bigram model's sampling ``rate`` and the ``total`` of its smoothed word counts."""

    name: str
    rate: float
    total: float

    def kept(self, count: Column) -> Column:
        """Return the expected discounted count ``max(n - 1, 0)`` for ``n ~ Binomial(count, rate)``.

        This is 0 for singleton bigrams, so they do not need to be stored.
        """
        return count * self.rate - 1 + (1 - self.rate) ** count

    def spare(self, count: Column, discounted_total: Column) -> Column:
        """Return a context's backoff mass, given the sum of its discounted bigram counts."""
        return count * self.rate + 1 - discounted_total

    def fallback_loss(self, backoff_mass: Column) -> Column:
        """Return a token's loss in bits, as both word and context, using only unigram backoff."""
        return log2(self.total / backoff_mass)

    def gain(self, count: Column, backoff_mass: Column, word_count: Column) -> Column:
        """Return the number of bits by which a bigram's ``count`` reduces :meth:`fallback_loss`."""
        probability = (word_count * self.rate + 1) / self.total
        return log2(1 + self.kept(count) / (backoff_mass * probability))


def build_size_matched_models(sizes: dict[str, int], n_ids: int) -> list[BigramModel]:
    """Build a model for each corpus from its token count, scaled to the smaller corpus."""
    min_size = max(min(sizes.values()), 1)
    rates = {name: min_size / max(size, 1) for name, size in sizes.items()}
    return [
        BigramModel(name, rate, sizes[name] * rate + n_ids)
        for name, rate in rates.items()
    ]
