SELECT * FROM {{lapsed_payments}}
