"""Algorithms on the co-membership graph, where two members are connected by every group they share.

They operate on memberships (see ``reelmill.operators.groups``) and never materialize the edges,
since a group of m members would produce m(m-1)/2 of them. Every iteration is checkpointed, so
losing an executor costs at most one iteration.
"""
