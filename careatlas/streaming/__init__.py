"""Streaming jobs that process the update and deactivation tables as files arrive.

Each call processes the data that has arrived since the last call with the same ``out_dir`` and returns the stored
result. Records can be weeks late and none may be dropped, so a watermark could never evict state. Job state is
therefore kept in Parquet tables rather than on the executors, with one load per micro-batch: a batch replayed
after a restart supersedes its previous attempt.
"""
