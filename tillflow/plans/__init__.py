"""Jobs grouped by domain. Each wires sources, operators and sinks together.

A function that takes `(spark, data_dir)` is a query: it runs over the shop's tables in that
directory and returns its result. Streaming queries also take a `Job`. Pass one to set checkpoint
and output locations, resume a query, or continuously read a growing table. Without one, they
process all available data once, in a new working directory.

The `NAME.sql` file next to a query is the reference SQL that tests validate its result against.
"""
