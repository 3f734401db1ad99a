"""The publish command end to end: build the site's data, put it into the site, sync the site to the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.operators.ranking import check_limit
from featherlens.operators.sync import DEFAULT_PREFIX
from featherlens.plans.build import read_inputs_once
from featherlens.plans.publish import ObjectStore, PublishResult, publish_site
from featherlens.plans.site_data import ENTRY_FILE, site_data_files, without_data_files
from featherlens.sources.tables import ReaderTables


def build_and_publish(
    t: ReaderTables,
    site_files: DataFrame,
    inventory: DataFrame,
    store: ObjectStore | None = None,
    default_icon: str = DEFAULT_ICON,
    n_feeds: int = 20,
    n_stars: int = 20,
    n_user_stars: int = 10,
    prefix: str | None = DEFAULT_PREFIX,
    delete_orphans: bool = True,
    acl: str | None = None,
) -> PublishResult:
    """Build the site data from the reader tables and publish it with ``site_files`` (``path, content``).

    The tables are read once for all sections. Only when all data files are stored does the sync with the
    bucket begin, so a failed build leaves the bucket as it was. New objects come first, then ``data.json``, which
    switches visitors to the new snapshot at once, and then the deletion of orphans. Published again from the same
    tables against the bucket this left (``PublishResult.bucket``), nothing is uploaded or deleted.
    """
    for name, n in (("n_feeds", n_feeds), ("n_stars", n_stars), ("n_user_stars", n_user_stars)):
        check_limit(n, name)
    once = read_inputs_once(t, default_icon)
    data = site_data_files(once, default_icon, n_feeds, n_stars, n_user_stars)
    return publish_site(
        without_data_files(site_files),
        inventory,
        prefix=prefix,
        delete_orphans=delete_orphans,
        acl=acl,
        store=store,
        entry_files=(ENTRY_FILE,),
        stored_files=data,
    )
