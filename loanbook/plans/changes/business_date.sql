SELECT max(date_value) FROM control_values WHERE setting = 'business_date'
