"""Labelled lines that the personal data finder learns from. All of them, with their numbers, names and keys, are made up.

``[kind|value]`` marks a value; everything outside brackets isn't personal data.
"""

EXAMPLES = r"""
please write to [email|mira@localhost] before friday
her address was [email|jo.lind@intranet] until may
send it to [email|support7@mailhost] or call us
mail [email|k_weber@büro.example] about the room
contact: [email|ana9@correo] , thanks
the offer @ 5 euros each ends soon
we met @ the station at 10 and left
follow @daily_news2 for more
server at [ip|fe80::1ff:fe23:4567:890a] did not answer
the host [ip|2001:db8::8a2e:370:7334] is down
ping [ip|2001:db8:0:1::17] twice
login from [ip|10.2.0.14] failed
blocked [ip|192.0.2.44] and [ip|198.51.100.7] today
version 10.2.0 and 4.11.3 are out
see section 3.2.1 and 4.0. of the manual
the train leaves at 10:45 and at 12:05:30 again
the ratio was 3:2 or 16:9
paid with [card|4111111111111111] yesterday
card [card|4012888888881881] was declined
card [card|5555555555554444] [card|4222222222222] both expired
numbers [card|4111111111111111] [card|5105105105105100] on file
the old [card|378282246310005] is gone
charge [card|4111 1111 1111 1111] please
use [card|5555-5555-5555-4444] for this
order 4111111111111112 has shipped
parcel 5555555555554445 4012888888881882 arrived
invoice 7000000000000001 and 9000000000000002 are open
item 1234567890123456 is out of stock
serial 0000111122223334 was replaced
call [phone|(020) 7946 0018] after six
phone [phone|555-0142] for details
my number is [phone|(555) 555-0187] now
tel. [phone|030 5550 1234] or fax
ring [phone|0171 555 0134] at night
reach me on [phone|+1 (555) 555-0123] today
office [phone|+44 20 7946 0991] is closed
telefon [phone|040/5550199] bitte
llame al [phone|555-0167] por favor
appelez le [phone|01 55 50 01 99] demain
from 1990 to 2003 it grew by 12 percent
in 1987 about 300 people lived there
between 10 and 15 of 200 members came
the 2nd of may 2021 was a sunday
due 2023-05-14 or 14/05/2023 at noon
it costs 1,299.00 or 15.50 a month
pages 120-134 and 201-9 are missing
isbn 978-3-16-148410-0 is sold out
rooms 101 102 103 104 are free
rows 5 7 9 11 13 15 17 and 20
scores 21 34 55 89 144 233 377 610
licensed under cc by-sa 4.0. see the file
the gnu general public license version 2.0. or later
the gnu general public license version 3. applies
apache license 2.0 and mpl 2.0 differ
http://example.org/a1/b2.html has more
www.example.com/news/2021/07 is online
token = "[secret|9f86d081884c7d659a2feaa0c55ad015a3bf4f1b]" in the file
token = "[secret|2C26B46B68FFC68FF99B453C1D304134134B9C7D]" was found
a key "[secret|fcde2b2edba56bf408601fb721fe9b5c338d10ee]" leaked
secret: [secret|b5d4045c3f466fa91fe2cc6abe79232a1a57cdf1] , revoke it
api_key=[secret|sk_4f9Qz81LmTt02bXc77RpWe5K] is set
password = "[secret|Tr0ub4dor9xK22mQ7]" was shared
token = "[secret|486ea46224d1bb4fb680f34f7c9ad96a8f24ec88]"
"[secret|7D865E959B2466918C9863AFCA942D0FB89D7C9A]"!! he wrote
commit 3f2a91c fixed it on day 2
model ab-1234 and type x200 are sold
the a4 and b12 roads are closed
covid19 and h2o are words with digits
route 66 is 3940 km long
uuid 550e8400-e29b-41d4-a716-446655440000 names a row
"""
