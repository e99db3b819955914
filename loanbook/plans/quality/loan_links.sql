-- Each loan with whether the rows that it points to exist.
SELECT
    *,
    (customer_id IN (SELECT customer_id FROM customers)) IS TRUE AS has_customer,
    (product_id IN (SELECT product_id FROM products)) IS TRUE AS has_product,
    (upper(frequency_id) IN (SELECT frequency_id FROM frequencies)) IS TRUE AS has_frequency
FROM loans
