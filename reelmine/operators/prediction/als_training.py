"""Blocked alternating least squares (ALS) using the original 64-bit ids.

Ratings are partitioned into user blocks and movie blocks, which stay fixed during training. A half
step sends each block the factors it needs from the other side and solves for its own (Zhou et al.,
2008). When there are many blocks, `als_placement` first reassigns entities so that few blocks need
each vector, and a `Relay` then shuffles only the vectors bound for a different block address.

An entity whose ratings exceed a fraction of a block is *split*: its ratings are stored only in the
other side's blocks. Each of those computes partial sums of the entity's normal equations right
after solving its own factors, and sends both together. A half step is therefore one shuffle with or
without split entities, every entity has one vector, and partitioning affects only rounding error.
"""

import hashlib
import logging
import math
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmine.kernels import least_squares as kernel
from reelmine.kernels.circles import list_members
from reelmine.operators.history import checksum
from reelmine.operators.prediction.als_placement import (
    MESSAGE_SCHEMA,
    default_block_address,
    assign_blocks_by_cluster,
    reassign_ratings,
    apply_block_assignments,
)
from reelmine.plans import budgets
from reelmine.plans.blocks import Blocks
from reelmine.plans.concurrency import map_concurrently
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.relay import Relay, ShuffledRelay
from reelmine.plans.staging import empty_table, materialize, measure, release
from reelmine.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

FACTOR_SCHEMA = (
    "kind string, entity_id bigint, rating_count bigint, factors array<double>"
)
KINDS = ("user", "movie")
OTHER_KIND = {"user": "movie", "movie": "user"}
# Maximum iterations per query. Checkpointing the factors limits recomputation after executor loss.
CHECKPOINT_INTERVAL = 5

_SOLVED_SCHEMA = FACTOR_SCHEMA.partition(", ")[2]
# Maximum rating count of an unsplit entity, as a fraction of the block size.
_ENTITY_SHARE = 0.25
# With many blocks, also split a movie if its raters' vectors exceed this multiple of the size of
# its partial sums.
_SPLIT_GAIN = 16
# A block receives up to one vector per rating, so blocks hold fewer ratings above this rank.
_FULL_BLOCK_RANK = 16


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Regularization is scaled by each entity's rating count."""

    rank: int = 5
    regularization: float = 0.01
    iterations: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.regularization, self.iterations) <= 0:
            raise ValueError(
                f"rank, regularization and iterations must be positive, not {self}"
            )


@dataclass(frozen=True)
class TrainingSet:
    """Rows of `user_id, movie_id, rating`, packed into blocks for reuse across fits.

    Attributes:
        sides: the blocks of each entity kind; empty if there are no ratings.
        split_counts: the number of split entities of each kind.
        homes: cluster-based block assignments as `kind, entity_id, home`, if any.
    """

    train: DataFrame
    sides: dict[str, Blocks]
    split_counts: dict[str, int]
    homes: DataFrame | None = None

    @classmethod
    def of(cls, train: DataFrame, rank: int = AlsSettings.rank) -> "TrainingSet":
        """Partition the ratings into user and movie blocks sized for fits up to `rank`."""
        spark = train.sparkSession
        rank_scale = max(rank / _FULL_BLOCK_RANK, 1)
        rating_count = train.count()
        if not rating_count:
            return cls(train, {}, dict.fromkeys(KINDS, 0))

        block_count = budgets.BLOCK_RATINGS.tasks_for(spark, rating_count * rank_scale)
        entity_limit = budgets.BLOCK_RATINGS.get(spark) * _ENTITY_SHARE / rank_scale
        user_limit = min(entity_limit, budgets.HISTORY_RATINGS.get(spark))
        use_clustering = block_count > budgets.HASHED_BLOCKS.get(spark)
        if use_clustering:
            sums_cost = kernel.message_bytes(
                0, block_count, rank
            ) / kernel.message_bytes(1, 0, rank)
            entity_limit = min(entity_limit, _SPLIT_GAIN * sums_cost)
        assigned, split_counts = _assign_hash_blocks(
            train, block_count, user_limit, entity_limit
        )
        log.info("Packing %d blocks of each kind; split: %s", block_count, split_counts)
        hash_partitioned = cls(train, _pack_blocks(assigned, block_count), split_counts)
        if not use_clustering:
            return hash_partitioned

        assignments = assign_blocks_by_cluster(hash_partitioned.sides)
        reassigned = reassign_ratings(hash_partitioned.sides, assignments)
        if split_counts["user"]:
            split_user_ratings = apply_block_assignments(
                assigned.where("user_split"),
                assignments,
                "movie",
                "movie_id",
                "movie_block",
            )
            reassigned = reassigned.unionByName(split_user_ratings)
        sides = _pack_blocks(reassigned, block_count)
        hash_partitioned.release()
        return cls(train, sides, split_counts, assignments)

    @property
    def has_whole_users(self) -> bool:
        """Whether the training set is non-empty and no user is split across blocks."""
        return bool(self.sides) and not self.split_counts["user"]

    def members(self, kind: str) -> DataFrame:
        """Return `<kind>_id, <kind>_split, <kind>_block` for all users or all movies."""
        entities = self.sides[kind].rows.mapInArrow(
            list_members, "id long, split boolean, block int"
        )
        return entities.toDF(*[f"{kind}_{name}" for name in entities.columns])

    def where(self, condition: Column, rank: int = AlsSettings.rank) -> "TrainingSet":
        """Return an independent, filtered training set, avoiding reclustering where possible."""
        train = self.train.where(condition)
        if not self.has_whole_users or train.isEmpty():
            return TrainingSet.of(train, rank)
        sides = _pack_blocks(
            reassign_ratings(self.sides).where(condition), self.sides["user"].count
        )
        return TrainingSet(
            train, sides, self.split_counts, self.homes and materialize(self.homes)
        )

    def factors(
        self,
        settings: AlsSettings,
        checkpoint_dir: str | None = None,
        initial_factors: DataFrame | None = None,
    ) -> DataFrame:
        """Fit the factors as `FACTOR_SCHEMA` rows; each iteration solves movies, then users.

        If `checkpoint_dir` is set, checkpoints are written there. A later fit resumes from the
        latest usable one, whether the earlier fit was interrupted or just ran fewer iterations, and
        produces the same factors as a run from scratch.

        `initial_factors` warm-starts the users from an earlier model's factors. A few iterations
        are then enough if only some of the ratings have changed.
        """
        if checkpoint_dir and initial_factors:
            raise ValueError(
                "a fit either resumes from its progress or starts from a model"
            )
        if (
            initial_factors
            and not initial_factors.where(f"size(factors) <> {settings.rank}").isEmpty()
        ):
            raise ValueError(
                f"the model to start from does not have rank {settings.rank}"
            )
        if not self.sides:
            return empty_table(self.train.sparkSession, FACTOR_SCHEMA)

        history = self._history(settings, checkpoint_dir) if checkpoint_dir else None
        completed_iterations, checkpoint = self._resumed(settings, history)
        checkpoint_interval = min(
            CHECKPOINT_INTERVAL, self._iterations_at_once(settings.rank)
        )
        # The final messages are read twice; a `Relay` serves them from its cache.
        checkpoint_last = bool(history) or not self.homes
        solve, solve_for_checkpoint, solve_final = (
            partial(kernel_fn, rank=settings.rank, ridge=settings.regularization)
            for kernel_fn in (
                kernel.next_messages,
                kernel.kept_factors,
                kernel.final_factors,
            )
        )
        restore_messages = partial(kernel.kept_messages, rank=settings.rank)
        with closing(self._relay()) as relay:
            if completed_iterations:
                messages = relay.pass_on("user", checkpoint, restore_messages)
            else:
                checkpoint = messages = self._first_messages(
                    "user", initial_factors, settings
                )
            for iteration in range(completed_iterations + 1, settings.iterations):
                messages = relay.pass_on("movie", messages, solve)
                is_last = iteration == settings.iterations - 1
                if checkpoint_last if is_last else iteration % checkpoint_interval == 0:
                    save = (
                        partial(history.replace, iteration) if history else materialize
                    )
                    new_checkpoint = save(
                        relay.results(
                            "user", messages, solve_for_checkpoint, MESSAGE_SCHEMA
                        )
                    )
                    relay.forget()
                    release(checkpoint)
                    checkpoint, messages = new_checkpoint, relay.pass_on(
                        "user", new_checkpoint, restore_messages
                    )
                else:
                    messages = relay.pass_on("user", messages, solve)

            incoming = {
                "movie": messages,
                "user": relay.pass_on("movie", messages, solve),
            }
            all_factors = union_all(
                _with_kind(
                    kind,
                    relay.results(kind, incoming[kind], solve_final, _SOLVED_SCHEMA),
                )
                for kind in KINDS
            )
            fitted_factors = materialize(all_factors)
        release(checkpoint)
        return fitted_factors

    def half_step(
        self, kind: str, fixed_factors: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Solve one side's `FACTOR_SCHEMA` rows given the other side's `fixed_factors`."""
        if not self.sides:
            return empty_table(self.train.sparkSession, FACTOR_SCHEMA)
        messages = self._first_messages(OTHER_KIND[kind], fixed_factors, settings)
        return materialize(self._solved(kind, messages, settings))

    def rmse(self, factors: DataFrame, settings: AlsSettings) -> float | None:
        """Return the training RMSE of `factors`, which must have been fitted with `settings`.

        Repeats the fit's last half step to avoid shuffling the ratings.
        """
        if not self.sides:
            return None
        kernel_fn = partial(
            kernel.explained_squares, rank=settings.rank, ridge=settings.regularization
        )
        messages = self._first_messages("movie", factors, settings)
        partial_sums = self.sides["user"].deliver(
            messages, kernel_fn, "explained double"
        )
        (explained,) = partial_sums.selectExpr("sum(explained)").first()
        sum_of_squares, count = self.train.selectExpr(
            "sum(pow(rating, 2))", "count(*)"
        ).first()
        return math.sqrt(max(sum_of_squares - explained, 0) / count)

    def fits_at_once(self, rank: int) -> int:
        """Return how many fits up to `rank` can run concurrently within `budgets.MESSAGE_BYTES`."""
        return max(self._iterations_at_once(rank) // CHECKPOINT_INTERVAL, 1)

    def release(self) -> None:
        """Release the materialized blocks. Call only after the last fit."""
        release(*(side.rows for side in self.sides.values()))
        if self.homes:
            release(self.homes)

    @cached_property
    def _layout(self) -> tuple:
        layout = checksum(self.train), self.sides["user"].count, self.split_counts
        return (*layout, "circles") if self.homes else layout

    @cached_property
    def _traffic(self) -> list[Row]:
        """The number of vectors and partial sums that each side sends per iteration."""
        aggregates = "sum(vectors)", "sum(partial_sums)"
        return [
            side.rows.selectExpr(*aggregates).first() for side in self.sides.values()
        ]

    def _iterations_at_once(self, rank: int) -> int:
        """Return the iteration limit for a query, whose shuffle files use disk until it ends."""
        bytes_per_iteration = sum(
            kernel.message_bytes(*counts, rank) for counts in self._traffic
        )
        if self.homes:
            blocks = union_all(side.rows for side in self.sides.values())
            bytes_per_iteration -= kernel.message_bytes(
                blocks.selectExpr("sum(staying)").first()[0], 0, rank
            )
        return max(
            budgets.MESSAGE_BYTES.get(self.train.sparkSession)
            // max(bytes_per_iteration, 1),
            1,
        )

    def _history(self, settings: AlsSettings, checkpoint_dir: str) -> VersionedTable:
        """Return the table of user factor checkpoints, named by a fingerprint of their inputs."""
        inputs = (
            self._layout,
            settings.rank,
            float(settings.regularization),
            settings.seed,
        )
        fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()[:24]
        return VersionedTable(
            self.train.sparkSession,
            f"{checkpoint_dir}/users-{fingerprint}",
            MESSAGE_SCHEMA,
        )

    def _relay(self) -> Relay | ShuffledRelay:
        """Create a relay; with clustered blocks, intra-cluster vectors stay in their partition."""
        if self.homes:
            return Relay(self.sides, kernel.MESSAGES)
        return ShuffledRelay(self.sides, MESSAGE_SCHEMA)

    def _resumed(
        self, settings: AlsSettings, history: VersionedTable | None
    ) -> tuple[int, DataFrame | None]:
        """Return the latest usable checkpoint's iteration and user factors, or `(0, None)`."""
        usable_versions = (
            [n for n in history.versions() if n < settings.iterations]
            if history
            else []
        )
        if usable_versions:
            log.info(
                "Resuming after iteration %d from %s", usable_versions[-1], history.path
            )
            return usable_versions[-1], history.read(before=settings.iterations)
        return 0, None

    def _first_messages(
        self, kind: str, initial_factors: DataFrame | None, settings: AlsSettings
    ) -> DataFrame:
        spark = self.train.sparkSession
        side = self.sides[kind]
        factors = (initial_factors or empty_table(spark, FACTOR_SCHEMA)).where(
            f"kind = '{kind}'"
        )
        factors = factors.withColumn(
            "target", default_block_address(spark, side.count, "entity_id")
        )
        if initial_factors and self.homes:
            factors = apply_block_assignments(
                factors, self.homes, kind, "entity_id", "target"
            )
        initialize = partial(
            kernel.first_messages, rank=settings.rank, seed=settings.seed
        )
        return side.deliver(factors, initialize, MESSAGE_SCHEMA)

    def _solved(
        self, kind: str, messages: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        solve = partial(
            kernel.final_factors, rank=settings.rank, ridge=settings.regularization
        )
        return _with_kind(
            kind, self.sides[kind].deliver(messages, solve, _SOLVED_SCHEMA)
        )


@contextmanager
def packed(
    train: DataFrame | TrainingSet, rank: int = AlsSettings.rank
) -> Iterator[TrainingSet]:
    """Yield `train` as a `TrainingSet`, releasing it on exit only if it was created here."""
    if isinstance(train, TrainingSet):
        yield train
        return
    training_set = TrainingSet.of(train, rank)
    try:
        yield training_set
    finally:
        training_set.release()


def _with_kind(kind: str, factors: DataFrame) -> DataFrame:
    return factors.select(F.lit(kind).alias("kind"), "*")


def _assign_hash_blocks(
    train: DataFrame, block_count: int, user_limit: float, movie_limit: float
) -> tuple[DataFrame, dict[str, int]]:
    """Add `<kind>_split, <kind>_block` to the ratings and count entities over the rating limit."""
    limit = f"if(side = 0, {user_limit}, {movie_limit})"
    id_exprs = [f"bigint({kind}_id) AS {kind}_id" for kind in KINDS]
    ratings = train.selectExpr(*id_exprs, "double(rating) AS rating")
    split_entities, split_counts = measure(
        ratings.selectExpr("stack(2, 0, user_id, 1, movie_id) AS (side, id)")
        .groupBy("side", "id")
        .count(),
        keep=f"count > {limit}",
        **{
            kind: f"count_if(side = {n} AND count > {limit})"
            for n, kind in enumerate(KINDS)
        },
    )
    for side, kind in enumerate(KINDS):
        key, is_split = f"{kind}_id", F.lit(False)
        if split_counts[kind]:
            split_ids = split_entities.where(f"side = {side}").selectExpr(
                f"id AS {key}", "count"
            )
            ratings = skew_safe_join(ratings, split_ids, key, "left")
            is_split = F.expr("count IS NOT NULL")
        address = default_block_address(train.sparkSession, block_count, key)
        ratings = ratings.withColumns(
            {f"{kind}_split": is_split, f"{kind}_block": address}
        )
        ratings = ratings.drop("count")
    return ratings, {kind: split_counts[kind] for kind in KINDS}


def _pack_blocks(ratings: DataFrame, block_count: int) -> dict[str, Blocks]:
    """Pack the ratings into their assigned user and movie blocks.

    A split entity's own block stores only which blocks hold its ratings, plus the ratings it shares
    with other split entities.
    """

    def pack_side(kind: str) -> Blocks:
        other_kind = OTHER_KIND[kind]
        payloads = ratings.selectExpr(
            f"{kind}_block AS block",
            f"{kind}_id AS id",
            f"{kind}_split AS is_split",
            f"{other_kind}_block AS other_block",
            f"{other_kind}_id AS other_id",
            f"{other_kind}_split AS other_is_split",
            "rating",
        ).mapInArrow(kernel.deal_ratings, "block int, parcel binary")
        size_fields = "vectors long", "partial_sums long", "staying long"
        return Blocks.pack(payloads, block_count, kernel.pack_block, *size_fields)

    return dict(
        zip(KINDS, map_concurrently(ratings.sparkSession, pack_side, KINDS, len(KINDS)))
    )
