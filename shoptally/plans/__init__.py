"""End-to-end jobs that read a data folder, process it, and publish to an output folder.

Every job publishes through a `Store`, so an interrupted run leaves the previous output intact and
a rerun completes the work. A job replaces only its own tables, so several jobs can share an output
folder. The data folder is never modified unless it is also the output folder.
"""
