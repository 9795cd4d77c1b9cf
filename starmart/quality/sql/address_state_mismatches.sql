-- The customers and sellers whose state is not the commonest one in their zip prefix.
-- uses: dim_customer, dim_seller, address_points
WITH parties (role, party_id, zip_code_prefix, state) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM dim_customer
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, seller_state FROM dim_seller
), usual AS (
    SELECT zip_code_prefix, geolocation_state AS usual_state
    FROM address_points
    WHERE geolocation_state IS NOT NULL
    GROUP BY zip_code_prefix, geolocation_state
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, usual_state) = 1
)
SELECT * FROM parties JOIN usual USING (zip_code_prefix) WHERE state <> usual_state
