-- uses: checked_orders
SELECT * EXCLUDE (broken), broken[1] AS reason FROM checked_orders WHERE broken[1] NOT LIKE '%_time'
