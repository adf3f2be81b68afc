"""Distributed k-nearest-neighbour (k-NN) search that avoids comparing all pairs.

``cells`` partitions the rows spatially into cells of bounded size, ``search`` joins rows to the cells that may
contain their neighbours, and ``peers`` maps the results back to the input table's keys.
"""
