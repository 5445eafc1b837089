"""DataFrame transformations that are independent of input paths and file formats.

Most are lazy. Those that reuse an intermediate result materialise it to the shared folder first.
"""
