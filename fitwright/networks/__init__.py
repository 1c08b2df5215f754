"""Data-parallel training and batch scoring for three fixed neural network architectures.

`training` and `scoring` are the Spark jobs. `tabular`, `convolutional` and `transformer` implement
the computations that their tasks run on each mini-batch.
"""
