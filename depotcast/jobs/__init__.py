"""Jobs that write output. Each takes a session, an input folder and an optional output folder.

The ``sql`` folder contains reference queries that the tests compare the job results against.
"""
