"""Score documents with a hierarchical Pitman-Yor bigram model trained on the whole corpus.

The model uses the Chinese restaurant process representation: each context is a restaurant, each
word that follows it is a dish, and each occurrence of that bigram is a customer seated at a table.

Nothing is pruned, subsampled or broadcast. The model is sharded using :mod:`exchange`:

1. Each word's home shard counts it and assigns it a compact id.
2. Bigrams are partitioned by context. Hot contexts are split across shards by word.
3. In each epoch, shards resample their seating by Gibbs sampling (:mod:`seating`). The home shards
   then sum table counts by word and context, which is how contexts share the parent distribution.
   Within an epoch, a shard sees other shards' counts as of the start of that epoch (Newman et al.,
   "Distributed Algorithms for Topic Models", 2009).
4. Each bigram's probability is averaged over the final samples and sent back to its documents.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.llm.exchange import (
    SHARD_BYTES,
    ShardExchange,
    ShardedDataFrame,
    apply_per_shard,
    extract_blobs,
    cogroup_shards,
    total,
    unpack_messages,
)
from feedlake.llm.seating import Priors, Seating
from feedlake.llm.words import TokenizedTexts

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, evidence double, score double"

# Key of the end-of-document token. It is also the context of a document's first token.
END_TOKEN = 0


def score_documents(
    documents: DataFrame,
    priors: Priors = Priors(),
    epochs: int = 2,
    sweeps: int = 3,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score all ``documents(doc_id, text, held_out)`` with a model trained on those not held out.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Sampling
    runs for ``epochs`` epochs of ``sweeps`` sweeps, and probabilities are averaged over the last
    epoch's sweeps. The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an add-one
    smoothed unigram model), ``score`` (log10 probability under this model) and ``perplexity``.

    Null or empty text yields only the end token, and a null ``held_out`` is treated as true.
    Duplicate rows are each trained on and scored. Without training data, every token is out of
    vocabulary and all scores are 0. Other columns are ignored. Results depend on ``seed`` and
    ``shard_bytes``, but not on the cluster or row order.
    """
    input_df = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce("held_out", F.lit(True)).alias("held_out"),
    )
    shards = ShardedDataFrame.deal(input_df, "text", shard_bytes)
    exchange = shards.post
    model = _PitmanYorModel(
        exchange,
        priors,
        seed,
        slice_tokens=max(1, shards.size // exchange.shards // 64),
    )
    vocabulary = exchange.gather(shards.each(model.report_words), model.number_words)
    bigrams = exchange.deliver(shards.each_with(vocabulary, model.report_bigrams))

    global_counts, corpus_totals = model.pool(
        apply_per_shard(bigrams, model.seat_together), samples=1
    )
    for epoch in range(1, epochs + 1):
        run_epoch = partial(model.reseat, epoch, sweeps, epoch == epochs)
        local_counts = cogroup_shards(bigrams, global_counts, run_epoch)
        global_counts, _ = model.pool(
            local_counts, samples=sweeps if epoch == epochs else 1
        )
    log_probs = cogroup_shards(bigrams, global_counts, partial(model.predict, sweeps))

    responses = exchange.deliver(vocabulary).withColumn("on_words", F.lit(True))
    responses = responses.union(
        exchange.deliver(log_probs).withColumn("on_words", F.lit(False))
    )
    scores = cogroup_shards(
        shards.rows, responses, model.score, SCORE_SCHEMA
    ).withColumn("corpus", corpus_totals)
    return scores.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "corpus.tokens AS train_tokens",
        "evidence - n_tokens * log10(corpus.tokens + corpus.words + 1) AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


class _TokenizedShard:
    """A shard's documents encoded as indices into ``keys``, the sorted hashes of their words."""

    def __init__(self, rows: pa.Table):
        words = TokenizedTexts.of(rows["text"], lower=True)
        encoded = pa.array(
            np.insert(words.hashes(), words.offsets[1:], END_TOKEN)
        ).dictionary_encode()
        first_idx, rank = arrays.factorize_rows(encoded.dictionary.to_numpy())
        self.keys = encoded.dictionary.to_numpy()[first_idx]
        self.numbers = rank[encoded.indices.to_numpy()]
        self.offsets = arrays.lengths_to_offsets(words.counts + 1)
        self.trains = np.repeat(~rows["held_out"].to_numpy(), words.counts + 1)

    def bigrams(
        self, ids: np.ndarray, slices: np.ndarray, num_shards: int
    ) -> tuple[np.ndarray, ...]:
        """Return each token's bigram index and each distinct bigram's context id, word id and shard."""
        rank = arrays.factorize_rows(ids)[1][self.numbers]
        first_idx, bigram_idx = arrays.factorize_rows(
            np.roll(rank, 1) * len(ids) + rank
        )
        context_idx = self.numbers[first_idx - 1]
        word_idx = self.numbers[first_idx]
        hashes = (arrays.mix64(ids) >> 2).view(np.int64)
        target_shards = (
            hashes[context_idx] + hashes[word_idx] % slices[context_idx]
        ) % num_shards
        return bigram_idx, ids[context_idx], ids[word_idx], target_shards


class _ShardBigrams:
    """The distinct bigrams sent to a shard, with contexts and words as indices into ``ids``."""

    def __init__(self, requests: pa.Table):
        context_ids, word_ids, counts, senders = unpack_messages(requests, 4)
        first_idx, self.of_record = arrays.factorize_rows(context_ids, word_ids)
        self.senders = senders.copy()
        self.customers = arrays.sum_by_group(self.of_record, counts, len(first_idx))
        context_offsets = arrays.find_run_offsets(context_ids[first_idx])
        all_ids = np.concatenate(
            [word_ids[first_idx], context_ids[first_idx[context_offsets[:-1]]]]
        )
        unique_idx, codes = arrays.factorize_rows(all_ids)
        self.ids = all_ids[unique_idx]
        self.word = codes[: len(first_idx)]
        self.context = np.repeat(codes[len(first_idx) :], np.diff(context_offsets))
        # A bigram seen once always has exactly one table, so it needs no resampling.
        self.movable = self.customers > 1

    def tables(self, movable_tables: np.ndarray) -> np.ndarray:
        """Return the table count of every bigram, given the counts of the movable ones."""
        tables = np.minimum(self.customers, 1)
        tables[self.movable] = movable_tables
        return tables

    def needed_to_move(self) -> np.ndarray:
        """Return a mask of the ``ids`` that are the word or context of a movable bigram."""
        mask = np.zeros(len(self.ids), bool)
        mask[self.word[self.movable]] = mask[self.context[self.movable]] = True
        return mask


@dataclass(frozen=True)
class _PitmanYorModel:
    """Per-shard training and scoring steps. Responses omit keys and are matched by request order."""

    post: ShardExchange
    priors: Priors
    seed: int
    slice_tokens: int

    def report_words(self, shard: int, rows: pa.Table) -> pa.Table:
        """Send each word's local training and held-out counts to its home shard."""
        tokens = _TokenizedShard(rows)
        counts = [
            np.bincount(tokens.numbers[mask], minlength=len(tokens.keys))
            for mask in (tokens.trains, ~tokens.trains)
        ]
        return self.post.pack(self.post.home(tokens.keys), tokens.keys, *counts, shard)

    def number_words(self, home_shard: int, requests: pa.Table) -> pa.Table:
        """Respond with each word's frequency rank, training count and number of context slices."""
        keys, train_counts, held_out_counts, senders = unpack_messages(requests, 4)
        first_idx, word_idx = arrays.factorize_rows(keys.view(np.uint64))
        train_counts, totals = (
            arrays.sum_by_group(word_idx, n, len(first_idx))
            for n in (train_counts, train_counts + held_out_counts)
        )
        rank = arrays.argsort_rows(arrays.argsort_rows(totals.max() - totals))
        slices = np.minimum(-(-totals // self.slice_tokens), self.post.shards)
        return self.post.pack(
            senders,
            home_shard,
            rank[word_idx],
            train_counts[word_idx],
            slices[word_idx],
        )

    def report_bigrams(
        self, shard: int, rows: pa.Table, vocabulary: pa.Table
    ) -> pa.Table:
        """Send each distinct bigram and its training count to the shard that owns it."""
        tokens, (ids, _, slices) = _TokenizedShard(rows), self._vocabulary(vocabulary)
        bigram_idx, context_ids, word_ids, target_shards = tokens.bigrams(
            ids, slices, self.post.shards
        )
        counts = np.bincount(bigram_idx[tokens.trains], minlength=len(word_ids))
        return self.post.pack(target_shards, context_ids, word_ids, counts, shard)

    def seat_together(self, shard: int, requests: pa.Table) -> pa.Table:
        """Initialise the seating with all occurrences of each bigram at a single table."""
        bigrams = _ShardBigrams(requests)
        sizes = bigrams.customers[bigrams.movable]
        tables = np.ones_like(sizes)
        request_mask = bigrams.needed_to_move()
        return self._report_tables(
            shard, bigrams, [tables], request_mask, [tables, sizes]
        )

    def reseat(
        self,
        epoch: int,
        sweeps: int,
        is_last: bool,
        shard: int,
        requests: pa.Table,
        messages: pa.Table,
    ) -> pa.Table:
        """Run one epoch of Gibbs sampling on a shard and report the resulting table counts."""
        bigrams = _ShardBigrams(requests)
        request_mask = bigrams.needed_to_move()
        corpus_totals = messages["corpus"][0].as_py()
        _, (word_tables,), (context_tables,) = self._pooled(
            messages, bigrams, request_mask, samples=1
        )
        movable_bigrams = (
            bigrams.context[bigrams.movable],
            bigrams.word[bigrams.movable],
        )
        seating = Seating(
            *movable_bigrams,
            *_deserialize_state(messages),
            context_tables,
            word_tables,
            corpus_totals["tables0"],
            corpus_totals["words"],
        )
        rng = np.random.default_rng([self.seed, epoch, shard])
        samples = []
        for _ in range(sweeps):
            seating.sweep(self.priors, rng)
            samples.append(seating.tables)
        if is_last:
            return self._report_tables(
                shard, bigrams, samples, np.ones_like(request_mask), samples
            )
        state = [seating.tables, seating.sizes]
        return self._report_tables(shard, bigrams, samples[-1:], request_mask, state)

    def pool(self, local_counts: DataFrame, samples: int) -> tuple[DataFrame, Column]:
        """Sum counts across shards. Return the responses with corpus totals added, and the totals."""
        names = ["words", "tokens", *(f"tables{sample}" for sample in range(samples))]

        def compute_totals(_: int, messages: pa.Table) -> pa.Table:
            ranks, _, _, customers, *word_tables = unpack_messages(
                messages, 4 + samples
            )
            vocab_size = np.count_nonzero(np.bincount(ranks, word_tables[0]))
            sums = [
                vocab_size,
                customers.sum(),
                *_delta_decode(np.array(word_tables)).sum(axis=1),
            ]
            return pa.table([[int(value)] for value in sums], names)

        def build_responses(home_shard: int, messages: pa.Table) -> pa.Table:
            ranks, senders, request_mask, customers, *deltas = unpack_messages(
                messages, 4 + 2 * samples
            )
            requested_ranks = ranks[request_mask > 0]
            columns = [arrays.sum_by_group(ranks, customers, 0)[requested_ranks]]
            for table_deltas in (deltas[:samples], deltas[samples:]):
                sums = [
                    arrays.sum_by_group(ranks, row, 0)
                    for row in _delta_decode(np.array(table_deltas))
                ]
                columns += [
                    row[requested_ranks] for row in _delta_encode(np.array(sums))
                ]
            responses = self.post.pack(senders[request_mask > 0], home_shard, *columns)
            return pa.concat_tables(
                [
                    responses,
                    *(
                        self.post.seal(home_shard, blob)
                        for blob in extract_blobs(messages)
                    ),
                ]
            )

        corpus_totals = total(
            self.post.gather(
                local_counts, compute_totals, ", ".join(f"{n} long" for n in names)
            )
        )
        responses = self.post.deliver(self.post.gather(local_counts, build_responses))
        return responses.withColumn("corpus", corpus_totals), corpus_totals

    def predict(
        self, samples: int, shard: int, requests: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Respond with the log10 of each bigram's mean probability over the sampled seatings."""
        bigrams = _ShardBigrams(requests)
        priors = self.priors
        corpus_totals = messages["corpus"][0].as_py()
        request_mask = np.ones(len(bigrams.ids), bool)
        customers, word_tables, context_tables = self._pooled(
            messages, bigrams, request_mask, samples
        )
        weight = np.zeros(len(bigrams.word))
        for sample, tables in enumerate(_deserialize_state(messages)):
            parent_probs = priors.parent(
                word_tables[sample],
                corpus_totals[f"tables{sample}"],
                corpus_totals["words"],
            )
            weight += bigrams.customers - priors.discount * bigrams.tables(tables)
            weight += priors.new_table(
                context_tables[sample][bigrams.context], parent_probs[bigrams.word]
            )
        mean_probs = weight / samples / (priors.strength + customers[bigrams.context])
        log_prob_bits = np.log10(mean_probs).astype(np.float32).view(np.uint32)
        return self.post.pack(bigrams.senders, shard, log_prob_bits[bigrams.of_record])

    def score(self, _: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Sum the log probabilities of each document's tokens."""
        is_vocab = responses["on_words"].to_numpy()
        tokens, (ids, counts, slices) = _TokenizedShard(rows), self._vocabulary(
            responses.filter(is_vocab)
        )
        bigram_idx, _, _, target_shards = tokens.bigrams(ids, slices, self.post.shards)
        (log_prob_bits,) = _align_responses(
            responses.filter(~is_vocab), target_shards, 1
        )
        log_probs = log_prob_bits.astype(np.uint32).view(np.float32).astype(np.float64)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": arrays.row_sums(
                    (counts > 0)[tokens.numbers], tokens.offsets
                ),
                "evidence": arrays.row_sums(
                    np.log10(counts + 1)[tokens.numbers], tokens.offsets
                ),
                "score": arrays.row_sums(log_probs[bigram_idx], tokens.offsets),
            }
        )

    def _vocabulary(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id, training count and slice count of each word in a shard, in key order."""
        columns = unpack_messages(responses, 4)
        home_shards, ranks, counts, slices = columns[:, arrays.argsort_rows(columns[0])]
        return ranks * self.post.shards + home_shards, counts, slices

    def _report_tables(
        self,
        shard: int,
        bigrams: _ShardBigrams,
        samples: list,
        request_mask: np.ndarray,
        state: list,
    ) -> pa.Table:
        """Report customer and table counts by word, and pass ``state`` to the shard's next step."""
        columns = [
            arrays.sum_by_group(bigrams.context, bigrams.customers, len(bigrams.ids))
        ]
        for group_idx in (bigrams.word, bigrams.context):
            sums = [
                arrays.sum_by_group(group_idx, bigrams.tables(s), len(bigrams.ids))
                for s in samples
            ]
            columns += list(_delta_encode(np.array(sums)))
        ranks, home_shards = np.divmod(bigrams.ids, self.post.shards)
        messages = self.post.pack(home_shards, ranks, shard, request_mask, *columns)
        return pa.concat_tables(
            [messages, self.post.seal(shard, _serialize_state(state))]
        )

    def _pooled(
        self,
        messages: pa.Table,
        bigrams: _ShardBigrams,
        request_mask: np.ndarray,
        samples: int,
    ) -> tuple:
        """Return global counts by id: context customers, word tables and context tables."""
        home_shards = bigrams.ids[request_mask] % self.post.shards
        columns = np.zeros((1 + 2 * samples, len(bigrams.ids)), np.int64)
        columns[:, request_mask] = _align_responses(messages, home_shards, len(columns))
        return columns[0], *map(_delta_decode, np.split(columns[1:], 2))


def _align_responses(
    responses: pa.Table, target_shards: np.ndarray, num_columns: int
) -> np.ndarray:
    """Reorder responses to match the requests that were sent to ``target_shards``."""
    columns = unpack_messages(responses, 1 + num_columns)
    positions = np.empty(len(target_shards), np.int64)
    positions[arrays.argsort_rows(target_shards)] = arrays.argsort_rows(columns[0])
    return columns[1:, positions]


def _delta_encode(samples: np.ndarray) -> np.ndarray:
    """Replace each sample after the first with its zigzag-encoded delta. Most deltas are 0."""
    deltas = np.diff(samples, axis=0)
    return np.concatenate([samples[:1], deltas << 1 ^ deltas >> 63])


def _delta_decode(coded: np.ndarray) -> np.ndarray:
    samples = coded.copy()
    for row in range(1, len(coded)):
        samples[row] = samples[row - 1] + (coded[row] >> 1 ^ -(coded[row] & 1))
    return samples


def _serialize_state(state: list[np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez(
        buffer, *(arr.astype(np.min_scalar_type(arr.max(initial=0))) for arr in state)
    )
    return zstandard.compress(buffer.getvalue(), 1)


def _deserialize_state(messages: pa.Table) -> list[np.ndarray]:
    (blob,) = extract_blobs(messages)
    with np.load(io.BytesIO(zstandard.decompress(blob))) as state:
        return [arr.astype(np.int64) for arr in state.values()]
