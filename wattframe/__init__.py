"""wattframe: energy-consumption analytics as Spark jobs.

Operators are plain ``DataFrame -> DataFrame`` functions that work on every
series, meter or customer at once; ``wattframe.plans`` composes them into the
jobs a data team runs (backtests, segmentations, load profiles, regional
roll-ups), each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
