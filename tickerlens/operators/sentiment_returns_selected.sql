SELECT * FROM {{sentiment_returns}} AS p
WHERE user_id IN ('880000000001', '880000000002', '880000000003') AND ticker IN ('qzx', 'vbq', 'jxw')
