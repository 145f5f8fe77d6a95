"""Models trained on the ledger: prediction, segmentation, merchant resolution, spending behaviour.

Per-household and per-merchant parameters stay distributed in DataFrames and are applied with joins.
Only fixed-size models, such as coefficients and cluster centroids, are collected to the driver.
"""
