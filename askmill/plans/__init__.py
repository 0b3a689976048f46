"""Forum analyses, implemented as DataFrame transformations.

Most are lazy. Those that detect hot keys, iterate or checkpoint an intermediate result run Spark jobs when called.
"""
