"""All models derived from one staged table, and the dependencies between them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargelens.distributed.workspace import materialize_if_large
from chargelens.operators import marts, scorecard, site, star
from chargelens.sources.tables import read_table


class Models:
    """The star schema and marts over staged ``charges``, each built lazily on first access."""

    def __init__(self, charges: DataFrame):
        self.charges = charges

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models from the ``standard_charges`` table in ``data_dir``."""
        return cls(read_table(spark, data_dir, "standard_charges"))

    @cached_property
    def staging(self) -> DataFrame:
        return star.build_staging_view(self.charges)

    @cached_property
    def hospitals(self) -> DataFrame:
        return materialize_if_large(star.build_hospital_dimension(self.charges))

    @cached_property
    def services(self) -> DataFrame:
        return materialize_if_large(star.build_service_dimension(self.charges))

    @cached_property
    def facts(self) -> DataFrame:
        return star.build_fact_table(self.charges)

    @cached_property
    def offers(self) -> DataFrame:
        return marts.offers(self.facts)

    @cached_property
    def prices(self) -> DataFrame:
        return marts.hospital_service_prices(self.facts)

    @cached_property
    def comparison(self) -> DataFrame:
        return marts.build_cash_price_comparison(
            self.prices, self.services, self.hospitals
        )

    @cached_property
    def comparable(self) -> DataFrame:
        return marts.build_cash_price_comparison(
            marts.comparable(materialize_if_large(self.prices)),
            self.services,
            self.hospitals,
        )

    @cached_property
    def variation(self) -> DataFrame:
        return marts.build_price_variation(self.offers, self.services)

    @cached_property
    def cash_vs_negotiated(self) -> DataFrame:
        return marts.cash_vs_negotiated(self.comparison)

    @cached_property
    def spreads(self) -> DataFrame:
        return site.compute_service_spreads(self.offers, self.services)

    @cached_property
    def scorecard(self) -> DataFrame:
        return scorecard.quality_scorecard(self.charges)
