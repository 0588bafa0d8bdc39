"""Vectorized Gibbs sampling of table assignments for many Chinese restaurant processes.

In a hierarchical Pitman-Yor language model every context is a restaurant, every token a customer,
and its word the customer's *dish*. Each table counts as one customer in the parent restaurant that
all contexts share (Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes",
2006). The parent draws from an open vocabulary, so it has exactly one table per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from feedlake.llm import arrays

# Steps per Gibbs sweep. If a dish has more customers than this, several are resampled per step.
TURNS = 16


@dataclass(frozen=True)
class Priors:
    """Discount (between 0 and 1) and strength (positive) parameters of the contexts and parent."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0

    def parent(
        self, word_tables: np.ndarray, total_tables: int, vocab_size: int
    ) -> np.ndarray:
        """Return each word's parent probability, treating all unseen words as a single outcome."""
        unseen_weight = self.parent_strength + self.parent_discount * vocab_size
        weights = np.where(
            word_tables > 0, word_tables - self.parent_discount, unseen_weight
        )
        return weights / (self.parent_strength + total_tables)

    def new_table(
        self, context_tables: np.ndarray, parent_probs: np.ndarray
    ) -> np.ndarray:
        """Return the sampling weight of a new table. Existing tables weigh ``size - discount``."""
        return (self.strength + self.discount * context_tables) * parent_probs


@dataclass
class Seating:
    """Sampler state for a set of dishes, each of which has at least two customers.

    Dish ``i`` is word ``word[i]`` in context ``context[i]`` and has ``tables[i]`` tables. ``sizes``
    holds the table sizes, grouped by dish. The remaining fields are corpus-wide counts: tables per
    context, tables per word, total tables and distinct words.
    """

    context: np.ndarray
    word: np.ndarray
    tables: np.ndarray
    sizes: np.ndarray
    context_tables: np.ndarray
    word_tables: np.ndarray
    all_tables: int
    all_words: int

    def sweep(self, priors: Priors, rng: np.random.Generator) -> None:
        """Run one Gibbs sweep, resampling every customer's table assignment in random order."""
        customer_counts = arrays.row_sums(
            self.sizes, arrays.lengths_to_offsets(self.tables)
        )
        # Each dish gets one slot per existing table, plus one per customer for possible new tables.
        slot_offsets = arrays.lengths_to_offsets(self.tables + customer_counts)
        occupied_slots = arrays.concat_ranges(slot_offsets[:-1], self.tables)
        free_slots = arrays.concat_ranges(
            slot_offsets[:-1] + self.tables, customer_counts
        )
        sizes = np.zeros(slot_offsets[-1], np.int64)
        sizes[occupied_slots] = self.sizes
        dish_ids = np.repeat(np.arange(len(customer_counts)), customer_counts)
        permutation = arrays.argsort_rows(
            dish_ids << 20 | rng.integers(1 << 20, size=len(dish_ids))
        )
        assignments = np.repeat(occupied_slots, self.sizes)[permutation]

        customer_steps = (arrays.concat_ranges(0, customer_counts) % TURNS).astype(
            np.uint8
        )
        weights = np.maximum(sizes - priors.discount, 0)
        cum_weights = np.zeros(len(sizes) + 1)
        for step in range(TURNS):
            active = np.flatnonzero(customer_steps == step)
            active_dishes = dish_ids[active]
            old_slots = assignments[active]
            np.subtract.at(sizes, old_slots, 1)
            weights[old_slots] = np.maximum(sizes[old_slots] - priors.discount, 0)
            emptied = np.flatnonzero(sizes[old_slots] == 0)
            self._count_tables(
                active_dishes[emptied[arrays.factorize_rows(old_slots[emptied])[0]]], -1
            )

            np.cumsum(weights, out=cum_weights[1:])
            low = cum_weights[slot_offsets[active_dishes]]
            high = cum_weights[slot_offsets[active_dishes + 1]]
            # Correct for batching: a sequential sampler would already have reassigned half of the
            # other removed customers on average.
            n_removed = np.bincount(active_dishes)[active_dishes]
            n_seated = customer_counts[active_dishes] - n_removed
            new_table_weight = (
                self._new_table(priors, active_dishes)
                * n_seated
                / (n_seated + (n_removed - 1) / 2)
            )
            draw = low + rng.random(len(active)) * (high - low + new_table_weight)
            is_new_table = draw >= high
            new_slots = np.where(
                is_new_table,
                free_slots[active],
                np.searchsorted(cum_weights, draw, "right") - 1,
            )
            np.add.at(sizes, new_slots, 1)
            weights[new_slots] = sizes[new_slots] - priors.discount
            self._count_tables(active_dishes[is_new_table], 1)
        self.tables, self.sizes = (
            arrays.row_sums(sizes > 0, slot_offsets),
            sizes[sizes > 0],
        )

    def _new_table(self, priors: Priors, dish_ids: np.ndarray) -> np.ndarray:
        parent_probs = priors.parent(
            self.word_tables[self.word[dish_ids]], self.all_tables, self.all_words
        )
        return priors.new_table(
            self.context_tables[self.context[dish_ids]], parent_probs
        )

    def _count_tables(self, dish_ids: np.ndarray, delta: int) -> None:
        np.add.at(self.context_tables, self.context[dish_ids], delta)
        np.add.at(self.word_tables, self.word[dish_ids], delta)
        self.all_tables += delta * len(dish_ids)
