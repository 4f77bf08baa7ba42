"""Registry of reports, audits and models by name. Each reads a warehouse or an extract folder without modifying it."""

from starmart.identity import contacts, matching
from starmart.models import (
    delays,
    destinations,
    no_shows,
    passenger_segments,
    pricing,
    sales_forecast,
)
from starmart.network import importance, paths
from starmart.plans import history
from starmart.quality import (
    constraints,
    orphans,
    profiling,
    quarantine,
    reconciliation,
    seating,
)
from starmart.reports import fares, journeys, operations, passengers, revenue, star

REPORTS = {
    report.__name__: report
    for report in (
        constraints.enforce_unique,
        orphans.orphan_key_audit,
        profiling.profile_source_columns,
        profiling.approx_hot_join_keys,
        quarantine.quarantine_implausible_flights,
        reconciliation.reconcile_fact_with_source,
        reconciliation.reconcile_booking_totals,
        seating.seat_assignment_audit,
        star.mart_revenue_rollup,
        star.mart_fare_cube,
        revenue.route_monthly_revenue,
        revenue.airport_rolling_revenue,
        revenue.route_distance_yield,
        revenue.booking_curve,
        revenue.unearned_revenue,
        fares.fare_outliers,
        fares.approx_fare_quantiles,
        passengers.passenger_value,
        passengers.top_passengers_per_airport,
        passengers.passenger_cohort_retention,
        passengers.approx_distinct_passengers,
        history.passenger_history,
        passengers.passenger_as_of_departure,
        operations.airport_on_time_performance,
        operations.route_duration_percentiles,
        operations.flight_load_factor,
        operations.route_no_show_rates,
        operations.fleet_daily_utilization,
        operations.peak_passengers_airborne,
        operations.airport_local_hour_traffic,
        journeys.origin_destination_markets,
        journeys.missed_connections,
        journeys.overlapping_passenger_flights,
        paths.cheapest_route_paths,
        paths.earliest_arrival_times,
        importance.airport_pagerank,
        contacts.passenger_contact_clusters,
        matching.match_similar_passengers,
        delays.predict_departure_delay,
        no_shows.predict_no_show,
        pricing.predict_segment_fare,
        sales_forecast.forecast_airport_sales,
        passenger_segments.cluster_passengers,
        destinations.recommend_destinations,
    )
}
