"""Streaming jobs that update a table incrementally as files arrive.

Late rows are always processed and duplicates are always dropped, however late they arrive. The jobs therefore
use no watermarks, and their state, which grows with the number of keys, is kept in RocksDB rather than on the heap.
"""
