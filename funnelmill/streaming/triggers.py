"""Trigger and checkpoint configuration for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter


def configure_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and a processing-time trigger interval such as ``"5 minutes"``.

    If ``every`` is ``None``, the query processes all available data and then stops.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
