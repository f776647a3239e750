"""Every job by name, with the DuckDB statement that states its result where one can.

Used by the command line (``python -m plateflow``) and by the tests.
"""

from __future__ import annotations

from plateflow.jobs import delivery as delivery_jobs
from plateflow.jobs import loyalty as loyalty_jobs
from plateflow.jobs import maintenance as maintenance_jobs
from plateflow.jobs import models as model_jobs
from plateflow.plans import couriers as courier_plans
from plateflow.plans import loyalty as loyalty_plans
from plateflow.plans import operations as operation_plans
from plateflow.plans import orders as order_plans
from plateflow.plans import quality as quality_plans
from plateflow.plans import recommendations as recommendation_plans
from plateflow.streaming import jobs as stream_jobs

JOBS = {
    "customer_return_model": model_jobs.customer_return_model,
    "stream_late_pickups": stream_jobs.stream_late_pickups,
    "publish_order_facts": delivery_jobs.publish_order_facts,
    "courier_pay_and_revenue": delivery_jobs.courier_pay_and_revenue,
    "courier_hourly_load": delivery_jobs.courier_hourly_load,
    "delivery_promise_accuracy": delivery_jobs.delivery_promise_accuracy,
    "dish_recommendations": loyalty_jobs.dish_recommendations,
    "validate_loyalty_tables": loyalty_jobs.validate_loyalty_tables,
    "cancellation_risk_model": model_jobs.cancellation_risk_model,
    "demand_forecast_hourly": model_jobs.demand_forecast_hourly,
    "customer_segments": model_jobs.customer_segments,
    "upsert_trip_state": maintenance_jobs.upsert_trip_state,
    "stream_clean_order_lines": stream_jobs.stream_clean_order_lines,
    "stream_clean_courier_trips": stream_jobs.stream_clean_courier_trips,
    "stream_hourly_item_volume": stream_jobs.stream_hourly_item_volume,
    "stream_courier_live_counts": stream_jobs.stream_courier_live_counts,
    "stream_daily_customer_points": stream_jobs.stream_daily_customer_points,
    "stream_order_sessions": stream_jobs.stream_order_sessions,
    "append_feed_batches": maintenance_jobs.append_feed_batches,
    "load_loyalty_tables": maintenance_jobs.load_loyalty_tables,
    "load_delivery_tables": maintenance_jobs.load_delivery_tables,
    "monthly_sales_report": maintenance_jobs.monthly_sales_report,
    "product_pair_counts": loyalty_jobs.product_pair_counts,
    "approx_best_sellers": loyalty_jobs.approx_best_sellers,
    "speed_trend_by_courier": delivery_jobs.speed_trend_by_courier,
    "delivery_duration_fit": delivery_jobs.delivery_duration_fit,
    "approx_pickup_minutes_quantiles": delivery_jobs.approx_pickup_minutes_quantiles,
    "approx_daily_distinct_customers": delivery_jobs.approx_daily_distinct_customers,
    "customer_spend": loyalty_jobs.customer_spend,
    "customer_visit_days": loyalty_jobs.customer_visit_days,
    "first_purchase": loyalty_jobs.first_purchase,
    "best_selling_product": loyalty_jobs.best_selling_product,
    "customer_favourite": loyalty_jobs.customer_favourite,
    "first_purchase_after_joining": loyalty_jobs.first_purchase_after_joining,
    "last_purchase_before_joining": loyalty_jobs.last_purchase_before_joining,
    "pre_membership_totals": loyalty_jobs.pre_membership_totals,
    "loyalty_points": loyalty_jobs.loyalty_points,
    "loyalty_points_inline": loyalty_jobs.loyalty_points_inline,
    "promo_points": loyalty_jobs.promo_points,
    "membership_flag": loyalty_jobs.membership_flag,
    "member_purchase_rank": loyalty_jobs.member_purchase_rank,
    "member_lifetime_rank": loyalty_jobs.member_lifetime_rank,
    "customer_loyalty_summary": loyalty_jobs.customer_loyalty_summary,
    "member_before_after": loyalty_jobs.member_before_after,
    "monthly_member_points": loyalty_jobs.monthly_member_points,
    "member_conversion_lag": loyalty_jobs.member_conversion_lag,
    "repeat_visit_gaps": loyalty_jobs.repeat_visit_gaps,
    "points_balance_at_month_end": loyalty_jobs.points_balance_at_month_end,
    "product_daily_sales": loyalty_jobs.product_daily_sales,
    "clean_order_lines": delivery_jobs.clean_order_lines,
    "clean_courier_trips": delivery_jobs.clean_courier_trips,
    "delivered_lines": delivery_jobs.delivered_lines,
    "validate_order_lines": delivery_jobs.validate_order_lines,
    "validate_courier_trips": delivery_jobs.validate_courier_trips,
    "items_ordered": delivery_jobs.items_ordered,
    "unique_orders": delivery_jobs.unique_orders,
    "deliveries_per_courier": delivery_jobs.deliveries_per_courier,
    "delivered_by_pizza": delivery_jobs.delivered_by_pizza,
    "ordered_by_pizza": delivery_jobs.ordered_by_pizza,
    "customer_pizza_mix": delivery_jobs.customer_pizza_mix,
    "max_order_size": delivery_jobs.max_order_size,
    "largest_delivered_order": delivery_jobs.largest_delivered_order,
    "modification_counts": delivery_jobs.modification_counts,
    "modification_counts_view": delivery_jobs.modification_counts_view,
    "fully_modified_items": delivery_jobs.fully_modified_items,
    "volume_by_hour": delivery_jobs.volume_by_hour,
    "volume_by_weekday": delivery_jobs.volume_by_weekday,
    "weekday_hour_heatmap": delivery_jobs.weekday_hour_heatmap,
    "daily_delivery_summary": delivery_jobs.daily_delivery_summary,
    "order_size_distribution": delivery_jobs.order_size_distribution,
    "customer_order_cohorts": delivery_jobs.customer_order_cohorts,
    "pizza_modification_rates": delivery_jobs.pizza_modification_rates,
    "topping_usage": delivery_jobs.topping_usage,
    "recipe_ingredients": delivery_jobs.recipe_ingredients,
    "customer_delivery_profile": delivery_jobs.customer_delivery_profile,
    "topping_modification_counts": delivery_jobs.topping_modification_counts,
    "order_item_labels": delivery_jobs.order_item_labels,
    "weekly_signups": delivery_jobs.weekly_signups,
    "signups_by_calendar_week": delivery_jobs.signups_by_calendar_week,
    "avg_pickup_minutes": delivery_jobs.avg_pickup_minutes,
    "prep_time_by_order_size": delivery_jobs.prep_time_by_order_size,
    "prep_time_size_correlation": delivery_jobs.prep_time_size_correlation,
    "avg_distance_per_customer": delivery_jobs.avg_distance_per_customer,
    "delivery_duration_range": delivery_jobs.delivery_duration_range,
    "delivery_speed": delivery_jobs.delivery_speed,
    "delivery_success_rate": delivery_jobs.delivery_success_rate,
    "courier_scorecard": delivery_jobs.courier_scorecard,
    "cancellation_breakdown": delivery_jobs.cancellation_breakdown,
    "courier_activation": delivery_jobs.courier_activation,
}

REFERENCE_SQL = {
    "stream_late_pickups": stream_jobs.STREAM_LATE_PICKUPS_SQL,
    "publish_order_facts": operation_plans.ORDER_OUTCOMES_SQL,
    "courier_pay_and_revenue": operation_plans.COURIER_PAY_AND_REVENUE_SQL,
    "courier_hourly_load": operation_plans.COURIER_HOURLY_LOAD_SQL,
    "delivery_promise_accuracy": operation_plans.DELIVERY_PROMISE_ACCURACY_SQL,
    "dish_recommendations": recommendation_plans.DISH_RECOMMENDATIONS_SQL,
    "validate_loyalty_tables": quality_plans.VALIDATE_LOYALTY_TABLES_SQL,
    "stream_clean_order_lines": stream_jobs.STREAM_CLEAN_ORDER_LINES_SQL,
    "stream_clean_courier_trips": stream_jobs.STREAM_CLEAN_COURIER_TRIPS_SQL,
    "stream_hourly_item_volume": stream_jobs.STREAM_HOURLY_ITEM_VOLUME_SQL,
    "stream_courier_live_counts": stream_jobs.STREAM_COURIER_LIVE_COUNTS_SQL,
    "stream_daily_customer_points": stream_jobs.STREAM_DAILY_CUSTOMER_POINTS_SQL,
    "stream_order_sessions": stream_jobs.STREAM_ORDER_SESSIONS_SQL,
    "monthly_sales_report": loyalty_plans.MONTHLY_SALES_REPORT_SQL,
    "product_pair_counts": loyalty_plans.PRODUCT_PAIR_COUNTS_SQL,
    "speed_trend_by_courier": courier_plans.SPEED_TREND_BY_COURIER_SQL,
    "delivery_duration_fit": courier_plans.DELIVERY_DURATION_FIT_SQL,
    "customer_spend": loyalty_plans.CUSTOMER_SPEND_SQL,
    "customer_visit_days": loyalty_plans.CUSTOMER_VISIT_DAYS_SQL,
    "first_purchase": loyalty_plans.FIRST_PURCHASE_SQL,
    "best_selling_product": loyalty_plans.BEST_SELLING_PRODUCT_SQL,
    "customer_favourite": loyalty_plans.CUSTOMER_FAVOURITE_SQL,
    "first_purchase_after_joining": loyalty_plans.FIRST_PURCHASE_AFTER_JOINING_SQL,
    "last_purchase_before_joining": loyalty_plans.LAST_PURCHASE_BEFORE_JOINING_SQL,
    "pre_membership_totals": loyalty_plans.PRE_MEMBERSHIP_TOTALS_SQL,
    "loyalty_points": loyalty_plans.LOYALTY_POINTS_SQL,
    "loyalty_points_inline": loyalty_plans.LOYALTY_POINTS_INLINE_SQL,
    "promo_points": loyalty_plans.PROMO_POINTS_SQL,
    "membership_flag": loyalty_plans.MEMBERSHIP_FLAG_SQL,
    "member_purchase_rank": loyalty_plans.MEMBER_PURCHASE_RANK_SQL,
    "member_lifetime_rank": loyalty_plans.MEMBER_LIFETIME_RANK_SQL,
    "customer_loyalty_summary": loyalty_plans.CUSTOMER_LOYALTY_SUMMARY_SQL,
    "member_before_after": loyalty_plans.MEMBER_BEFORE_AFTER_SQL,
    "monthly_member_points": loyalty_plans.MONTHLY_MEMBER_POINTS_SQL,
    "member_conversion_lag": loyalty_plans.MEMBER_CONVERSION_LAG_SQL,
    "repeat_visit_gaps": loyalty_plans.REPEAT_VISIT_GAPS_SQL,
    "points_balance_at_month_end": loyalty_plans.POINTS_BALANCE_AT_MONTH_END_SQL,
    "product_daily_sales": loyalty_plans.PRODUCT_DAILY_SALES_SQL,
    "clean_order_lines": quality_plans.CLEAN_ORDER_LINES_SQL,
    "clean_courier_trips": quality_plans.CLEAN_COURIER_TRIPS_SQL,
    "delivered_lines": quality_plans.DELIVERED_LINES_SQL,
    "validate_order_lines": quality_plans.VALIDATE_ORDER_LINES_SQL,
    "validate_courier_trips": quality_plans.VALIDATE_COURIER_TRIPS_SQL,
    "items_ordered": order_plans.ITEMS_ORDERED_SQL,
    "unique_orders": order_plans.UNIQUE_ORDERS_SQL,
    "deliveries_per_courier": order_plans.DELIVERIES_PER_COURIER_SQL,
    "delivered_by_pizza": order_plans.DELIVERED_BY_PIZZA_SQL,
    "ordered_by_pizza": order_plans.ORDERED_BY_PIZZA_SQL,
    "customer_pizza_mix": order_plans.CUSTOMER_PIZZA_MIX_SQL,
    "max_order_size": order_plans.MAX_ORDER_SIZE_SQL,
    "largest_delivered_order": order_plans.LARGEST_DELIVERED_ORDER_SQL,
    "modification_counts": order_plans.MODIFICATION_COUNTS_SQL,
    "modification_counts_view": order_plans.MODIFICATION_COUNTS_SQL,
    "fully_modified_items": order_plans.FULLY_MODIFIED_ITEMS_SQL,
    "volume_by_hour": order_plans.VOLUME_BY_HOUR_SQL,
    "volume_by_weekday": order_plans.VOLUME_BY_WEEKDAY_SQL,
    "weekday_hour_heatmap": order_plans.WEEKDAY_HOUR_HEATMAP_SQL,
    "daily_delivery_summary": order_plans.DAILY_DELIVERY_SUMMARY_SQL,
    "order_size_distribution": order_plans.ORDER_SIZE_DISTRIBUTION_SQL,
    "customer_order_cohorts": order_plans.CUSTOMER_ORDER_COHORTS_SQL,
    "pizza_modification_rates": order_plans.PIZZA_MODIFICATION_RATES_SQL,
    "topping_usage": order_plans.TOPPING_USAGE_SQL,
    "recipe_ingredients": order_plans.RECIPE_INGREDIENTS_SQL,
    "customer_delivery_profile": order_plans.CUSTOMER_DELIVERY_PROFILE_SQL,
    "topping_modification_counts": order_plans.TOPPING_MODIFICATION_COUNTS_SQL,
    "order_item_labels": order_plans.ORDER_ITEM_LABELS_SQL,
    "weekly_signups": courier_plans.WEEKLY_SIGNUPS_SQL,
    "signups_by_calendar_week": courier_plans.SIGNUPS_BY_CALENDAR_WEEK_SQL,
    "avg_pickup_minutes": courier_plans.AVG_PICKUP_MINUTES_SQL,
    "prep_time_by_order_size": courier_plans.PREP_TIME_BY_ORDER_SIZE_SQL,
    "prep_time_size_correlation": courier_plans.PREP_TIME_SIZE_CORRELATION_SQL,
    "avg_distance_per_customer": courier_plans.AVG_DISTANCE_PER_CUSTOMER_SQL,
    "delivery_duration_range": courier_plans.DELIVERY_DURATION_RANGE_SQL,
    "delivery_speed": courier_plans.DELIVERY_SPEED_SQL,
    "delivery_success_rate": courier_plans.DELIVERY_SUCCESS_RATE_SQL,
    "courier_scorecard": courier_plans.COURIER_SCORECARD_SQL,
    "cancellation_breakdown": courier_plans.CANCELLATION_BREAKDOWN_SQL,
    "courier_activation": courier_plans.COURIER_ACTIVATION_SQL,
}
