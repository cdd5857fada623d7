"""Registry of queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptide.plans import (
    activity,
    baskets,
    changes,
    customers,
    dimensions,
    documents,
    estimates,
    logs,
    orders,
    predictions,
    quality,
    recovery,
    sales,
)
from shoptide.streaming.activity import (
    ArrivalDayJob,
    DayCloseJob,
    FirstLaunchJob,
    NewDeviceMonitor,
    SessionJob,
)
from shoptide.streaming.alerts import UnpaidAlertJob
from shoptide.streaming.articles import ArticleActivityJob
from shoptide.streaming.at_arrival import ArticleAtArrivalJob, OrderAtArrivalJob
from shoptide.streaming.buyers import FirstArrivalJob
from shoptide.streaming.chains import Chain, LogChain, OrderChain
from shoptide.streaming.collector import LogCollector
from shoptide.streaming.dimensions import (
    ArticleJob,
    BrandJob,
    CategoryJob,
    ProductJob,
    ProvinceJob,
    UserJob,
)
from shoptide.streaming.documents import DocumentJob
from shoptide.streaming.export import KafkaExport
from shoptide.streaming.job import StreamJob
from shoptide.streaming.lines import BrandSalesJob, LineEnricher
from shoptide.streaming.order_joins import ArrivalSplitJob, WideOrderJob, WindowJoinJob
from shoptide.streaming.orders import OrderEnricher, OrderIndexJob
from shoptide.streaming.routing import ChangeRouter, ResumedRouter

_QUERY_MODULES = (
    logs,
    activity,
    changes,
    recovery,
    dimensions,
    orders,
    sales,
    customers,
    baskets,
    quality,
    documents,
    estimates,
    predictions,
)
_JOB_CLASSES = (
    LogChain,
    LogCollector,
    FirstLaunchJob,
    ArrivalDayJob,
    NewDeviceMonitor,
    DayCloseJob,
    SessionJob,
    OrderChain,
    ChangeRouter,
    ResumedRouter,
    ProvinceJob,
    BrandJob,
    CategoryJob,
    ProductJob,
    UserJob,
    ArticleJob,
    ArticleAtArrivalJob,
    OrderEnricher,
    LineEnricher,
    WideOrderJob,
    OrderIndexJob,
    OrderAtArrivalJob,
    FirstArrivalJob,
    WindowJoinJob,
    ArrivalSplitJob,
    BrandSalesJob,
    ArticleActivityJob,
    UnpaidAlertJob,
    DocumentJob,
    KafkaExport,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
JOBS: dict[str, type[StreamJob] | type[Chain]] = {job.name: job for job in _JOB_CLASSES}
