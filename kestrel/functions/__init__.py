"""Column-level functions: activations, softmax, dot products, keyed draws,
array manipulation and report formatting.  All are native Spark
expressions, so they stay inside the JVM and compose with any plan."""

from kestrel.functions.core import (
    argmax,
    dot,
    is_finite,
    keyed_uniform,
    log_softmax,
    relu,
    sigmoid,
    sigmoid_derivative,
    softmax,
    step,
    xlogy,
)

__all__ = [
    "argmax",
    "dot",
    "is_finite",
    "keyed_uniform",
    "log_softmax",
    "relu",
    "sigmoid",
    "sigmoid_derivative",
    "softmax",
    "step",
    "xlogy",
]
