"""kestrel: supervised-classification analytics as Spark DataFrame jobs.

Labelled rows, points and images are loaded and checked, encoded, scaled,
split and batched; perceptron, logistic and multilayer models are fitted
and scored; losses, accuracy and confusion counts come back as DataFrames.
Everything runs as Spark plans over whole tables: Python only appears
inside Arrow-batched tasks where a computation is sequential or a dense
layer is wide.
"""

__version__ = "0.1.0"
