"""Structured Streaming versions of the reports and the landing-zone checks.

Each query reads log lines as a file stream, keeps its running state in the
checkpoint under the shared folder, and writes every micro-batch to a sink
folder named by batch id.  A restarted query replays at most the last batch;
readers take one committed attempt per batch, so nothing is counted or
emitted twice, and no folder is ever overwritten.
"""
