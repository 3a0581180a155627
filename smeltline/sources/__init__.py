"""Readers and writers for files, tables and message topics."""

from pyspark import cloudpickle

from smeltline.sources import file_tasks

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)
