"""Writers that keep a sorted result's order across parallel part files.

A globally sorted DataFrame is range partitioned, so part file ``part-00000``
holds the first rows, ``part-00001`` the next, and so on. Every writer here
writes in parallel (no single-task coalesce) and replaces the target folder.
"""
