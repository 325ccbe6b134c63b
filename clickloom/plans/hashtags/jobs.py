"""Streaming jobs that compute trending hashtags from messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.plans.hashtags.slides import (
    Slide,
    SlideFileWriter,
    TopTagsSink,
    log_slide,
)
from clickloom.plans.hashtags.trends import (
    NO_WATERMARK_DELAY,
    TREND_WINDOW,
    build_arrival_windows_job,
)
from clickloom.sources.statuses import with_arrival_time
from clickloom.streaming.windows import SlidingWindow


class Trending:
    """Computes trending hashtags from a stream with ``received_at`` and ``text`` columns.

    Writes the ``windows`` table, the ``slides`` text files and the ``checkpoint`` under ``output``. A job with the same
    ``output`` resumes from that checkpoint. Each slide's ten most frequent tags are passed to ``on_slide``. With
    ``ascending``, the slides and those lists start from the least frequent tag. ``disorder`` is the watermark delay.
    """

    def __init__(
        self,
        statuses: DataFrame,
        output: str,
        on_slide: Callable[[Slide], None] = log_slide,
        window: SlidingWindow = TREND_WINDOW,
        disorder: str = NO_WATERMARK_DELAY,
        ascending: bool = False,
    ):
        self.slides = SlideFileWriter(output, ascending)
        sinks = [self.slides, TopTagsSink(on_slide, ascending=ascending)]
        self.job = build_arrival_windows_job(statuses, output, sinks, window, disorder)
        self.table = self.job.table


def live_trending(
    stream: DataFrame,
    output: str,
    on_slide: Callable[[Slide], None] = log_slide,
    window: SlidingWindow = TREND_WINDOW,
    ascending: bool = False,
) -> Trending:
    """Build a :class:`Trending` on any stream with a ``text`` column, using processing-time timestamps.

    ``job.start()`` then runs it indefinitely. The watermark advances only when rows arrive, so wrap a source that can
    go idle in :func:`clickloom.sources.statuses.with_heartbeat`.
    """
    return Trending(
        with_arrival_time(stream.select("text")),
        output,
        on_slide,
        window,
        ascending=ascending,
    )
