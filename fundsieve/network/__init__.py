"""Graph analytics on the network of transfers between customers.

The graph is never collected to a single machine. Each iteration is a join followed by an
aggregation with a map-side combine, and intermediate state is stored in the checkpoint directory.
"""
