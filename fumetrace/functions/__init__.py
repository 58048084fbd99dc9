"""Builders for Spark SQL expression strings. All expressions are evaluated in the JVM.

An expression string is sent to Spark in one call, whereas the equivalent `Column` expression takes
one call per operator. The streaming jobs replan the entire calculation for every micro-batch and
would otherwise spend more time on those calls than on processing data.
"""
