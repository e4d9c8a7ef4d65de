"""Descriptions stored with the published marts (table and column comments)."""

TABLE_DOCS = {
    "fct_customer_retention": "One row per active customer-month and customer dimension row, labelled new, "
    "retained or reactivated, with cohort and segment.",
    "fct_cohort_retention": "Retention curve per acquisition cohort and segment by months since the cohort "
    "month, with rates and running totals.",
    "fct_monthly_metrics": "Monthly active, new, retained, reactivated and churned customers per country and "
    "business group, with rates; each segment's first month is left out.",
    "dashboard_kpi_cube": "The monthly metrics in total, per country, per business group and per both, with "
    "customers counted once at every level.",
    "conformed_customers": "One row per customer, with country and business group as the accepted lists spell them.",
    "unrecognised_customer_values": "Raw customer and acquisition rows whose value fits no accepted entry.",
}

COLUMN_DOCS = {
    "fct_customer_retention": {
        "customer_id": "Customer id; NULL for periods without a customer.",
        "activity_month": "First day of a calendar month touched by a valid period of the customer.",
        "cohort_month": "First day of the month of the customer's first valid period start.",
        "cohort_year": "1 January of the year of the customer's first valid period start.",
        "first_activity_date": "Earliest start date among the customer's valid periods.",
        "customer_country": "Country from the customer dimension; NULL when the customer has no customer row.",
        "business_group": "Acquisition business group, 'Unknown' when missing; NULL without a customer row.",
        "months_since_cohort": "Calendar months from the cohort month to the activity month.",
        "is_active": "Always 1: the customer was active in the month.",
        "is_cohort_month": "1 when the activity month is the cohort month.",
        "is_retained_from_previous_month": "1 when the customer was also active in the calendar month before.",
        "is_reactivation": "1 when the customer returns after at least one inactive month.",
    },
    "fct_cohort_retention": {
        "cohort_month": "Cohort: first day of the customers' first active month.",
        "customer_country": "Country segment; NULL groups customers without a customer row.",
        "business_group": "Business group segment.",
        "months_since_cohort": "Age of the cohort in calendar months.",
        "cohort_size": "Distinct customers active in the cohort month; NULL when a key is NULL.",
        "active_customers": "Distinct customers active at this age.",
        "retained_customers": "Distinct customers active at this age and the month before.",
        "reactivated_customers": "Distinct customers returning at this age after a gap.",
        "retention_rate": "active_customers / cohort_size, a fraction.",
        "mom_retention_rate": "retained_customers / active_customers, a fraction.",
        "churn_rate": "1 - retention_rate.",
        "cumulative_active_customers": "Running sum of active_customers over ages up to this one.",
        "previous_retention_rate": "retention_rate at the next lower age present.",
        "previous_churn_rate": "churn_rate at the next lower age present.",
    },
    "fct_monthly_metrics": {
        "activity_month": "First day of the month.",
        "customer_country": "Country segment; NULL groups customers without a customer row.",
        "business_group": "Business group segment.",
        "active_customers": "Distinct customers active in the month.",
        "new_customers": "Distinct customers whose cohort month is this month.",
        "retained_customers": "Distinct customers active this month and the month before.",
        "reactivated_customers": "Distinct customers returning after a gap.",
        "previous_month_active": "active_customers of the segment's previous present month.",
        "churned_customers": "previous_month_active - retained_customers.",
        "retention_rate": "retained_customers / previous_month_active, a fraction.",
        "previous_month_retention_rate": "retention_rate of the segment's previous present month.",
        "retention_rate_mom_change": "retention_rate - previous_month_retention_rate.",
        "churn_rate": "churned_customers / previous_month_active, a fraction.",
        "growth_rate": "(active_customers - previous_month_active) / previous_month_active.",
        "acquisition_rate": "new_customers / active_customers.",
    },
}

COLUMN_DOCS["dashboard_kpi_cube"] = {
    "level": "Which segment columns apply: total, country, group or country_and_group; the others are NULL.",
    **{c: text for c, text in COLUMN_DOCS["fct_monthly_metrics"].items() if c != "previous_month_retention_rate"},
}

COLUMN_DOCS["conformed_customers"] = {
    "customer_id": "Customer; one row each.",
    "customer_country": "The accepted country that the customer's rows stand for; NULL if there is none or more than one.",
    "country_values": "Number of different accepted countries among the customer's rows; more than 1 is a contradiction.",
    "business_group": "The accepted business group, 'Unknown' if there is none or more than one.",
    "group_values": "Number of different accepted business groups among the customer's rows.",
}

COLUMN_DOCS["unrecognised_customer_values"] = {
    "attribute": "customer_country or business_group.",
    "customer_id": "Customer of the raw row.",
    "as_read": "The value as delivered, which fits no entry of the accepted list.",
}
