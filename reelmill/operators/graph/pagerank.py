"""Weighted PageRank with a guaranteed relative error bound for every member."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from reelmill.operators.graph.blocks import (
    GroupBlock,
    MemberBlock,
    BipartiteGraph,
    cached_network,
)
from reelmill.operators.parcels import MESSAGE_SCHEMA, Inbox, BlockOutput, Message
from reelmill.runtime.scratch import Checkpoint

# Shuffled values start with this many mantissa bits and gain one per iteration as their accuracy improves.
_INITIAL_PRECISION_BITS = 7
_FULL_PRECISION_BITS = 53


def pagerank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the ``strength`` and PageRank ``score`` of every ``member`` that has a partner. Scores average 1.

    An edge's weight is the total weight of the groups two members share, and strength is the weighted degree.
    A member's *contribution* is their score divided by their strength. A group's *mass* is the sum of its
    members' contributions, and each member receives that mass minus their own contribution. The solver iterates
    on the masses until every score is provably within ``tolerance``. Chebyshev acceleration reduces the number
    of iterations to about a third.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must lie in [0, 1), and tolerance must be at least 1e-9"
        )

    def emit_scores(block: MemberBlock, inbox: Inbox) -> BlockOutput:
        score = _compute_contributions(block, inbox, damping) * block.strength
        yield {"member": inbox["names"][0], "strength": block.strength, "score": score}

    with cached_network(groups.filter(col("size") > 1)) as graph:
        inflows = graph.groups.apply(
            partial(_send_group_mass, digits=_FULL_PRECISION_BITS),
            _solve(graph, damping, tolerance),
        )
        return graph.member_rows(
            emit_scores, inflows, columns="strength long, score double"
        )


def _solve(graph: BipartiteGraph, damping: float, tolerance: float) -> DataFrame:
    """Iterate until the residuals show that the group masses, and hence the contributions, are within ``tolerance``.

    The inverse of the system matrix is non-negative. It maps the *base* (the masses with zero inflow) to the exact
    masses, and ``size * (1 - damping) / (1 + damping)`` to at most ``size``. So if the residuals are below ``error``
    times ``residual_scale``, each mass is accurate to ``error``, relative to the mean of that mass and the mass
    implied by the minimum contribution per member. The residuals include a margin for rounding error.
    """
    # The eigenvalues of this system's Jacobi iteration matrix lie between 0 and this radius.
    radius = 2 * damping / (1 + damping)
    num_members, total_strength = graph.member_totals(
        lambda block: (len(block.strength), block.strength.sum())
    )

    def send_contributions(
        block: MemberBlock, inbox: Inbox, digits: int
    ) -> BlockOutput:
        return block.send(
            "shares",
            _round_mantissa(_compute_contributions(block, inbox, damping), digits)[
                block.members
            ],
        )

    def initialize_mass(block: GroupBlock, inbox: Inbox) -> BlockOutput:
        base_mass = block.to_groups(*inbox["shares"])
        initial_mass = _round_mantissa(
            base_mass + damping * block.sizes * (num_members / total_strength),
            _INITIAL_PRECISION_BITS,
        )
        yield from (block.keep(kind, initial_mass) for kind in ("pools", "previous"))
        yield block.keep(
            "base",
            _round_mantissa(
                base_mass * (1 - 2.0 ** (1 - _INITIAL_PRECISION_BITS)),
                _INITIAL_PRECISION_BITS,
            ),
        )

    def update_mass(
        block: GroupBlock,
        inbox: Inbox,
        digits: int,
        momentum: float,
        min_contribution: float,
    ) -> BlockOutput:
        (mass,), (previous_mass,), (base_mass,) = (
            inbox["pools"],
            inbox["previous"],
            inbox["base"],
        )
        implied_mass = block.to_groups(*inbox["shares"])
        jacobi_step = mass + 2 / (2 - radius) * (implied_mass - mass)
        yield block.keep(
            "pools",
            _round_mantissa(
                np.maximum(previous_mass + momentum * (jacobi_step - previous_mass), 0),
                digits,
            ),
        )
        yield block.keep("previous", mass)
        residual = np.abs(implied_mass - mass) + 3 * 2.0**-digits * implied_mass
        residual_scale = (base_mass + min_contribution * block.sizes * (1 - radius)) / 2
        yield {
            "error": [np.max(residual / residual_scale)],
            "smallest": [np.min(mass / block.sizes)],
        }

    initial = Checkpoint(
        graph.groups.apply(
            initialize_mass,
            graph.members.apply(
                partial(send_contributions, digits=_INITIAL_PRECISION_BITS)
            ),
        )
    )
    base_masses = initial.frame.filter("kind = 'base'")
    state = initial.frame.filter("kind != 'base'")
    previous_checkpoint, min_contribution = None, 0.0
    for iteration, momentum in enumerate(_chebyshev_weights(radius / (2 - radius))):
        digits = min(_INITIAL_PRECISION_BITS + iteration, _FULL_PRECISION_BITS)
        inflows = graph.groups.apply(
            partial(_send_group_mass, digits=digits), state.filter("kind = 'pools'")
        )
        contributions = graph.members.apply(
            partial(send_contributions, digits=digits), inflows
        )
        update_fn = partial(
            update_mass,
            digits=digits,
            momentum=momentum,
            min_contribution=min_contribution,
        )
        updated = graph.groups.apply(
            update_fn,
            contributions,
            state,
            base_masses,
            schema=f"{MESSAGE_SCHEMA}, error double, smallest double",
        )
        checkpoint = Checkpoint(
            updated, error=F.max("error"), smallest=F.min("smallest")
        )
        if previous_checkpoint:
            previous_checkpoint.discard()
        state = checkpoint.frame.filter(isnotnull("kind")).select(*Message._fields)
        if not checkpoint.rows or checkpoint.metrics["error"] <= tolerance / (
            1 + tolerance
        ):
            return state.filter("kind = 'previous'").withColumn("kind", lit("pools"))
        previous_checkpoint, min_contribution = (
            checkpoint,
            checkpoint.metrics["smallest"],
        )


def _send_group_mass(block: GroupBlock, inbox: Inbox, digits: int) -> BlockOutput:
    return block.send(
        "inflow",
        _round_mantissa(block.to_slots(block.weights * inbox["pools"][0]), digits),
    )


def _compute_contributions(
    block: MemberBlock, inbox: Inbox, damping: float
) -> np.ndarray:
    """Solve the PageRank equation for each member's contribution, given the group masses."""
    inflow = block.to_members(*inbox["inflow"]) if "inflow" in inbox else 0
    return (1 - damping + damping * inflow) / (
        block.strength + damping * block.presence
    )


def _round_mantissa(values: np.ndarray, digits: int) -> np.ndarray:
    """Round ``values`` to a relative error of at most ``2 ** -digits`` so that they compress much better."""
    mantissas, exponents = np.frexp(values)
    return np.ldexp(np.rint(mantissas * 2.0**digits), exponents - digits)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
